"""The lasting warehouse: one step for all tables, whatever stops before it."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from taxilake.plans import silver
from taxilake.sources.warehouse import Warehouse


class Stop(Exception):
    """Raised to stop a run at a chosen write, as a lost job would."""


def same(a, b):
    assert Counter(map(str, a.select(*sorted(a.columns)).collect())) == Counter(map(str, b.select(*sorted(b.columns)).collect()))


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path):
    root = str(tmp_path)
    wh = Warehouse(spark, root)
    wh.stage(spark.range(5), "a.t")
    wh.commit()
    for n in (7, 9, 11):
        wh.stage(spark.range(100 + n), "a.t")  # a run that stops here
        assert Warehouse(spark, root).read("a.t").count() < 100
        wh = Warehouse(spark, root)
        wh.stage(spark.range(n), "a.t")
        wh.commit()
        assert Warehouse(spark, root).read("a.t").count() == n
    assert len(list((tmp_path / "a.t").iterdir())) == 2


def test_two_runs_cannot_both_commit(spark, tmp_path):
    one, other = (Warehouse(spark, str(tmp_path)) for _ in range(2))
    one.commit()
    with pytest.raises(RuntimeError, match="another run"):
        other.commit()
