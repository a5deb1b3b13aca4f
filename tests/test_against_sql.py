"""Test that every job with an exact result matches its reference SQL."""

from pathlib import Path

import pytest

import courtlens
from courtlens.plain_sql import get_sql_path
from courtlens.registry import JOB_PACKAGES, job_functions
from tests.support import assert_matches_sql

EXACT_JOBS = {
    name: job for name, job in job_functions().items() if get_sql_path(job).exists()
}


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
@pytest.mark.parametrize("job", EXACT_JOBS.values(), ids=EXACT_JOBS)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert assert_matches_sql(
        job(spark, data_dir), job, data_dir
    ), "an empty result proves nothing"


def test_every_sql_file_belongs_to_a_job():
    root = Path(courtlens.__file__).parent
    names = {
        path.stem
        for package in (*JOB_PACKAGES, "records")
        for path in (root / package).rglob("*.sql")
    }
    assert names - EXACT_JOBS.keys() == {"parsed_sources"}
