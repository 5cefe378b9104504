"""Declared schemas of every stored table and every raw input.

Inputs are read with these schemas rather than inferred, so a file with a
drifting layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ARCHIVE_EVENTS = _schema(
    ("id", L),
    ("type", S),
    ("actor", _schema(("id", L), ("login", S))),
    ("repo", _schema(("id", L), ("name", S))),
    ("org", _schema(("id", L))),
    ("created_at", TS),
)

# The 2015+ flat export layout of the archive.
FLAT_ARCHIVE = _schema(
    ("type", S), ("org_id", L), ("repo_id", L), ("repo_name", S),
    ("actor_login", S), ("actor_id", L), ("created_at", TS),
)

LEGACY_ARCHIVE = _schema(
    ("type", S), ("repository_organization", S), ("repository_owner", S),
    ("repository_name", S), ("actor", S), ("created_at", S),
)

REPOS = _schema(
    ("repo_id", L), ("name", S), ("owner", S), ("homepage", S), ("language", S),
    ("description", S), ("num_events", L), ("num_stars", L), ("num_forks", L),
    ("num_watchers", L), ("created_at", TS), ("updated_at", TS),
    ("last_release_at", TS), ("status", I),
)

LOGINS = _schema(("login_id", L), ("login", S), ("created_at", D))

RATINGS = _schema(("login_id", L), ("repo_id", L), ("rating", T.ShortType()), ("created_at", TS))

REPO_REDIRECTS = _schema(("name_previous", S), ("name_updated", S))

RELEASES = _schema(
    ("release_id", L), ("repo_id", L), ("login_id", L), ("url", S), ("name", S),
    ("tag", S), ("body", S), ("published_at", TS), ("created_at", TS),
)

STAGED_RELEASES = _schema(
    ("release_id", L), ("repo", S), ("login", S), ("url", S), ("name", S),
    ("commitish", S), ("tag", S), ("body", S), ("published_at", TS), ("created_at", TS),
)

API_RESPONSES = _schema(("name", S), ("fetched_at", TS), ("body", S))

REPO_TASKS = _schema(("task_id", L), ("repo_id", L), ("name", S), ("created_at", TS))

IMAGE = _schema(
    ("origin", S), ("height", I), ("width", I), ("nChannels", I), ("mode", I),
    ("data", T.BinaryType()),
)

SCREENSHOTS = _schema(("path", S), ("image", IMAGE))

REPO_PAGES = _schema(("name", S), ("fetched_at", TS), ("html", S))

RANKINGS = _schema(
    ("language", S), ("period", I), ("repo_id", L), ("start_date", D),
    ("end_date", D), ("rank", I), ("num_events", L),
)

RESULT_PAGES = _schema(("job_id", L), ("page_no", L), ("body", S))

RECOMMENDATIONS = _schema(
    ("model_id", I), ("repo_id", L), ("recommended_repo_id", L), ("score", T.DoubleType()),
)

# Headed event CSV as the archive export writes it: code, name, login, epoch microseconds.
EVENTS_CSV = _schema(("type", I), ("repo", S), ("login", S), ("created_at", L))

# Headerless cohort CSV: times are epoch seconds.
COHORT_CSV = _schema(("login_id", L), ("repo_id", L), ("rating", T.ShortType()), ("created_at", L))

LOOKUP_CSV = _schema(("key", S), ("value", S))

HISTOGRAM = T.ArrayType(T.StructType([
    T.StructField("n", L, True), T.StructField("lo", T.DoubleType(), True)]))

IMAGE_SCORES = T.StructType([
    T.StructField("path", S, True), T.StructField("width", I, True),
    T.StructField("height", I, True), T.StructField("edges", T.DoubleType(), True),
    T.StructField("histogram", HISTOGRAM, True),
])

TABLES = {
    "archive_events": ARCHIVE_EVENTS,
    "legacy_archive": LEGACY_ARCHIVE,
    "repos": REPOS,
    "logins": LOGINS,
    "ratings": RATINGS,
    "repo_redirects": REPO_REDIRECTS,
    "releases": RELEASES,
    "staged_releases": STAGED_RELEASES,
    "api_responses": API_RESPONSES,
    "repo_tasks": REPO_TASKS,
    "screenshots": SCREENSHOTS,
    "repo_pages": REPO_PAGES,
    "result_pages": RESULT_PAGES,
}
