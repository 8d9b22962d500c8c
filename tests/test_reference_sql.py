"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from tarmac import jobs
from tarmac.reference_sql import REFERENCE_SQL
from tests.compare import compare, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    problems = compare(getattr(jobs, name)(spark, data_dir), duck(data_dir), REFERENCE_SQL[name])
    assert not problems, problems
