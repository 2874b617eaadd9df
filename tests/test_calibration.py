"""The map from scores to probabilities, against the direct formula on made-up scores and SQL on stored ones."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from conftest import assert_same, data_dir, duck

from staylens.operators.calibration import SCORE_CALIBRATION_SQL, calibrate, fit_calibration
from staylens.plans import calibration as plans
from staylens.sources.summary_store import SnapshotStore


def table(spark, rows):
    return spark.createDataFrame(rows, "high_demand_proxy int, score double")


def by_formula(rows):
    """Each score's value: the greatest over starts of the least over ends of the share between them."""
    scores = sorted({s for _, s in rows})
    count = {s: (sum(y == 1 for y, x in rows if x == s), sum(x == s for _, x in rows)) for s in scores}
    share = lambda a, b: Fraction(sum(count[s][0] for s in scores[a : b + 1]), sum(count[s][1] for s in scores[a : b + 1]))
    value = {s: max(min(share(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}
    pools = {}
    for s in scores:
        pools.setdefault(value[s], []).append(s)
    return [(p[0], p[-1], sum(count[s][1] for s in p), sum(count[s][0] for s in p), float(v)) for v, p in pools.items()]


@pytest.mark.parametrize("seed", range(3))
def test_equals_the_direct_formula(spark, seed):
    rng = random.Random(seed)
    scores = [rng.randrange(25) / 7 - 1 for _ in range(300)]
    rows = [(int(rng.random() < (s + 1) / 4), s) for s in scores]
    odd = [(1, None), (0, float("nan")), (None, 0.5)]
    _, found = fit_calibration(table(spark, rows + odd).repartition(5))
    assert [tuple(r) for r in found.sort("score_from").collect()] == by_formula(rows)


def test_stored_map_is_applied_and_kept_without_new_rows(spark, scratch):
    store = SnapshotStore(spark, scratch)
    with pytest.raises(FileNotFoundError):
        plans.calibrated_scores(store, table(spark, [(0, 0.1)]))
    plans.publish_calibration(store, table(spark, [(0, 0.1), (1, 0.2), (0, 0.2), (1, 0.4), (0, 0.5), (1, 0.5), (1, 0.9)]))
    assert plans.publish_calibration(store, table(spark, [(1, None)])).count() == 0
    asked = table(spark, [(None, s) for s in (-5.0, 0.1, 0.2, 0.45, 0.9, 7.0, None, float("nan"))])
    got = [r.calibrated for r in plans.calibrated_scores(store, asked).collect()]
    assert got[:6] == pytest.approx([0, 0, 0.5, 2 / 3, 1, 1]) and got[6:] == [None, None]
    assert calibrate(asked, fit_calibration(table(spark, [(1, 0.3)]))[0]).columns == ["high_demand_proxy", "score", "calibrated"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_scores_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(plans.demand_score_calibration(spark, root), duck(root).execute(SCORE_CALIBRATION_SQL).fetchall())
