"""starfold: open-source project discovery analytics on Spark.

Public activity (stars and forks) becomes implicit ratings; ratings become
per-language rankings over rolling windows and item-to-item recommendations;
a project catalog is kept current from metadata replies, renames and releases;
and screenshots of project pages are scored for a header collage.

Every job is a DataFrame transform, so Catalyst plans it and the same code runs
on a laptop or a large cluster.
"""

__version__ = "0.1.0"
