"""Every job that has reference SQL beside it returns what the SQL returns."""

import importlib
import os

import pytest

from tests.support import SQL_DIR, compare

MODULES = ["clicks", "ordered", "patterns", "text", "feed", "joins"]
# Reference SQL whose correlated lookups are slow in DuckDB: checked on the smallest tables.
SMALL_ONLY = {"early_firing_count", "periodic_user_pv"}


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(f"clickweave.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    sf = "sf0.001" if name in SMALL_ONLY else "sf0.01"
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    ok, msg = compare(_job(name)(spark, folder), (SQL_DIR / f"{name}.sql").read_text(), folder)
    assert ok, msg
