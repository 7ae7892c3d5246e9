import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import features as FE
from ledgerline.operators import forecast as FC
from ledgerline.plans import forecast as P
from ledgerline.plans import prices
from ledgerline.sources.ticks import valid_ticks
from tests.helpers import raw_ticks
from tests.oracle import check_against_sql

ORACLE_CASES = [
    (P.training_eligibility, P.TRAINING_ELIGIBILITY_SQL),
    (P.minmax_scale, P.MINMAX_SCALE_SQL),
    (P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL),
    (P.forecast_metrics, P.FORECAST_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def series(spark, name, prices, start="2024-01-01 00:00", id0=0):
    t0 = dt.datetime.fromisoformat(start)
    rows = [(id0 + i, name, float(p), (t0 + dt.timedelta(hours=i)).isoformat(sep=" "), None)
            for i, p in enumerate(prices)]
    return valid_ticks(raw_ticks(spark, rows))


def test_eligibility_and_split_sizes(spark):
    ticks = series(spark, "A", range(69)).unionByName(series(spark, "B", range(70), id0=1000))
    elig = {r.commodity: r for r in FE.training_eligibility(ticks).collect()}
    assert not elig["A"].eligible and elig["B"].eligible and elig["B"].sequences == 10
    split = FE.chronological_split(FE.lookback_sequences(FE.minmax_scale(FE.training_rows(ticks))))
    got = {(r.commodity, r.split): r["count"] for r in split.groupBy("commodity", "split").count().collect()}
    assert got == {("B", "train"): 8, ("B", "test"): 2}
    first = split.where(F.col("seq_index") == 0).first()
    assert len(first.features) == 60 and first.features[0] == 0.0
    assert first.label == pytest.approx(60 / 69)


def test_constant_series_scales_to_zero(spark):
    scaled = FE.minmax_scale(FE.training_rows(series(spark, "C", [5.0] * 80))).collect()
    assert {r.scaled for r in scaled} == {0.0}


def test_training_history_order(spark):
    ticks = series(spark, "D", range(100))
    row = FE.training_history(ticks, days=1, rows_per_day=24).first()
    assert row.n == 24 and row.prices == [float(x) for x in range(76, 100)]
    assert row.first_at < row.last_at


def test_forecasts_on_a_line(spark):
    days = [(k, "A", 10.0 + 2 * k, f"2024-01-{k + 1:02d} 12:00", None) for k in range(20)]
    ticks = valid_ticks(raw_ticks(spark, [*days, (90, "B", -1.005, "2024-01-03 00:00", None)]))
    as_of = F.lit("2024-01-20").cast("date")
    carried = {(r.commodity, r.step): (str(r.date), r.predicted_price) for r in FC.carried_forward(ticks, as_of, 2).collect()}
    assert carried[("A", 2)] == ("2024-01-22", 48.0) and carried[("B", 1)][1] == pytest.approx(-1.0, abs=0.011)
    line = {(r.commodity, r.step): r.predicted_price for r in FC.trend(ticks, as_of, 2).collect()}
    assert line == {("A", 1): pytest.approx(50.0), ("A", 2): pytest.approx(52.0)}


def test_backtest_uses_earlier_ticks_only(spark):
    rng = np.random.default_rng(1)
    prices = [float(x) for x in rng.uniform(5, 9, 40)]
    rows = [(3 * k + j, "A", p, (dt.datetime(2024, 1, 1) + dt.timedelta(days=k, hours=j)).isoformat(sep=" "), None)
            for k, p in enumerate(prices) for j in range(3)]
    got = {r.step: r for r in FC.backtest(valid_ticks(raw_ticks(spark, rows)), 2).collect()}
    for step in (1, 2):
        carried, model = [], []
        for origin in range(23, 40 - step):  # from the 70th tick on
            slope, start = np.polyfit(range(origin + 1), prices[:origin + 1], 1)
            carried.append(prices[origin] - prices[origin + step])
            model.append(start + slope * (origin + step) - prices[origin + step])
        assert got[step].forecasts == len(carried)
        assert got[step].carried_mae == pytest.approx(np.abs(carried).mean())
        assert got[step].model_rmse == pytest.approx(np.sqrt(np.square(model).mean()))


def expected_bands(prices, horizon, lookback, level):
    """Bands by their definition, from {day: price} with days counted from the forecast's date."""
    def line(origin):
        xs = [d for d in prices if origin - lookback < d <= origin]
        if len(xs) < 2:
            return None
        slope, start = np.polyfit(xs, [prices[d] for d in xs], 1)
        return lambda day: start + slope * day

    out = {}
    for step in range(1, horizon + 1):
        errors = {}
        for origin in range(min(prices), 0):
            forecast = line(origin)
            if forecast and origin + step in prices:
                errors[origin + step] = prices[origin + step] - forecast(origin + step)
        quantiles = lambda known: np.quantile(known, [(1 - level) / 2, (1 + level) / 2]) if known else None
        held = []
        for day, error in errors.items():
            known = quantiles([e for d, e in errors.items() if d <= day - step])
            if known is not None:
                held.append(known[0] - 1e-6 * abs(prices[day]) <= error <= known[1] + 1e-6 * abs(prices[day]))
        if (forecast := line(0)):
            low, high = quantiles(list(errors.values())) if errors else (None, None)
            price = forecast(step)
            out[step] = (price, price + low if errors else None, price + high if errors else None, len(errors), np.mean(held) if held else None)
    return out


def test_bands_match_their_definition(spark):
    rng = np.random.default_rng(7)
    histories = {"WALK": {d: 100 + float(x) for d, x in zip(range(-79, 1), rng.normal(size=80).cumsum())},
                 "GAPS": {d: float(rng.uniform(5, 9)) for d in range(-60, 1) if rng.random() < 0.3},
                 "ENDED": {d: 50.0 + d for d in range(-40, -30)}, "NEW": {-1: 3.0, 0: 4.0}, "ONCE": {-2: 3.0}, "FLAT": {d: 0.1 for d in range(-20, 1)}}
    end = dt.datetime(2024, 3, 1)
    rows = [(k, c, p, str(end + dt.timedelta(days=d, hours=k % 24))[:16], None)
            for k, (c, d, p) in enumerate((c, d, p) for c, h in histories.items() for d, p in h.items())]
    # A later tick must not matter.
    ticks = valid_ticks(raw_ticks(spark, [*rows, (9999, "WALK", 500.0, "2024-03-02 00:00", None)]))
    day = F.lit("2024-03-01").cast("date")
    got = FC.bands(FC.trend(ticks, day, 3, 20), FC.trend_errors(FC.daily_prices(ticks, day), 3, 20)).collect()
    want = {(c, s): v for c, h in histories.items() for s, v in expected_bands(h, 3, 20, 0.8).items()}
    assert {(r.commodity, r.step) for r in got} == set(want) and len(want) == 12
    for r in got:
        for a, b in zip((r.predicted_price, r.lower_price, r.upper_price, r.tested, r.coverage), want[r.commodity, r.step]):
            assert a == b or a == pytest.approx(b, abs=1e-9), (r, want[r.commodity, r.step])


def test_bands_hold_the_stated_share_of_later_prices(spark):
    rng = np.random.default_rng(1)  # prices that scatter alike around a slow rise
    rows = [(1000 * c + d, f"C{c}", 100 + 0.05 * d + float(x), str(dt.datetime(2024, 1, 1) + dt.timedelta(days=d))[:16], None)
            for c in range(8) for d, x in enumerate(rng.normal(size=300))]
    ticks, day = valid_ticks(raw_ticks(spark, rows)), F.lit("2024-10-26").cast("date")
    for level in (0.5, 0.9):
        shares = [r.coverage for r in FC.bands(FC.trend(ticks, day, 2), FC.trend_errors(FC.daily_prices(ticks, day), 2), level).collect()]
        assert len(shares) == 16 and abs(np.mean(shares) - level) < 0.07


def test_chart_joins_recent_prices_and_forecasts(spark, sf0001):
    chart = P.price_chart(spark, sf0001, days=1, rows_per_day=5, horizon=3)
    rows = chart.collect()
    actual, ahead = ([r for r in rows if r.kind == k] for k in ("actual", "forecast"))
    newest = {(r.commodity, r.tick_id, r.price) for r in prices.price_history(spark, sf0001, 5).collect()}
    assert {(r.commodity, r.ref, r.price) for r in actual} == newest and len(newest) == len(actual)
    assert len(ahead) == 3 * len({r.commodity for r in actual}) == len({(r.commodity, r.ref) for r in ahead})
    last = P.default_as_of(spark, sf0001)
    assert {(r.ref, r.time.date()) for r in ahead} == {(k, last + dt.timedelta(days=k)) for k in (1, 2, 3)}
    assert all(r.lower_price <= r.upper_price for r in ahead if r.lower_price is not None)
    assert P.history_with_forecast(spark, sf0001, 1, 5, horizon=3).columns == ["commodity", "kind", "ref", "time", "price"]


def test_scaling_inverts(spark, sf0001):
    scaled = P.scaled_training_rows(spark, sf0001)
    back = scaled.select("price", FE.inverse_scale(F.col("scaled"), F.col("price_min"),
                                                   F.col("price_max")).alias("back"))
    worst = back.select(F.max(F.abs(F.col("price") - F.col("back")))).first()[0]
    assert worst < 1e-6
    bounds = scaled.agg(F.min("scaled"), F.max("scaled")).first()
    assert bounds[0] >= 0.0 and bounds[1] <= 1.0
