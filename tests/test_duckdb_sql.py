"""Every job with a DuckDB SQL statement of its result returns the same rows
as DuckDB running that SQL over the same tables (clean and odd copies)."""

import pytest

from beatflow.plans import evaluation, monitoring, quality
from beatflow.streaming import monitor
from compare import duckdb_rows, same_rows
from conftest import data_root

CASES = [
    (mod, name[:-4].lower(), name)
    for mod in (quality, evaluation, monitor, monitoring)
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,query,const", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb_sql(spark, scale, mod, query, const):
    root = data_root(scale)
    df = getattr(mod, query)(spark, root)
    cols, ref = duckdb_rows(root, getattr(mod, const))
    assert df.columns == cols
    ok, msg = same_rows(df.collect(), ref)
    assert ok, msg
