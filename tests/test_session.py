import os

import pytest

from starfold.session import materialize, shared_dir, temporary_tables


def folders(spark):
    return {name for name in os.listdir(shared_dir(spark).removeprefix("file:")) if name.startswith("numbers-")}


def test_intermediates_go_when_their_block_ends(spark):
    kept = materialize(spark.range(3), "numbers")
    before = folders(spark)
    with temporary_tables(spark):
        outer = materialize(spark.range(5), "numbers")
        with temporary_tables(spark):
            materialize(spark.range(7), "numbers")
            assert len(folders(spark) - before) == 2
        assert outer.count() == 5 and len(folders(spark) - before) == 1
    assert folders(spark) == before and kept.count() == 3


def test_intermediates_go_when_a_job_fails(spark):
    before = folders(spark)
    with pytest.raises(ValueError), temporary_tables(spark):
        materialize(spark.range(5), "numbers")
        raise ValueError
    assert folders(spark) == before
