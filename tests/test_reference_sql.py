"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from revcycle import jobs
from revcycle.operators.sql import names, reference_sql
from tests.compare import diff, duckdb_rows


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
# The streaming jobs with reference SQL run over files they release themselves; their checks live elsewhere.
@pytest.mark.parametrize("name", [n for n in names() if hasattr(jobs, n)])
def test_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
