"""Each job with reference SQL returns exactly the rows the SQL states."""

import pytest
from compare import assert_same

from changeflow.plans import archive, events, serving
from changeflow.plans.sql import ORACLE_SQL

JOBS = {name: getattr(module, name) for module in (archive, events, serving) for name in dir(module)}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    base = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, base), base, ORACLE_SQL[name])
