"""Each forecast revision raises one alert, with few scans of the batch and the stored observations."""

import random
from itertools import permutations

import pytest

from ridelake.streaming.alerts import ForecastRevisions
from tests.support import assert_rows_equal, executed_stages
from tests.test_streaming import absorb, timestamp_at, make_observation


def test_first_batch_is_scanned_once_per_stored_table(spark, tmp_path):
    revisions = ForecastRevisions(spark, str(tmp_path))
    with executed_stages(spark) as stages:
        alerts = absorb(
            spark,
            revisions,
            0,
            *(make_observation(30 * poll, 120 * poll) for poll in range(200)),
        )
    assert alerts.count() == 199
    assert sum(stage.inputRecords() > 0 for stage in stages) == 2


def test_subsequent_batch_reads_stored_observations_once(spark, tmp_path):
    revisions = ForecastRevisions(spark, str(tmp_path))
    initial_batch = [
        {**make_observation(0, 0), "trip_id": f"T{trip}"} for trip in range(1000)
    ]
    absorb(spark, revisions, 0, *initial_batch)
    with executed_stages(spark) as stages:
        alerts = absorb(
            spark, revisions, 1, {**make_observation(30, 120), "trip_id": "T7"}
        )
    assert_rows_equal(alerts.select("trip_id", "revision"), [("T7", 120)])
    assert sum(stage.inputRecords() for stage in stages) < 1.1 * len(initial_batch)


@pytest.mark.parametrize("batches", [1, 3])
def test_alerts_handle_duplicates_ties_nulls_and_empty_batches(
    spark, tmp_path, batches
):
    rng = random.Random(5)
    delays = [0, 0, 119, 120, -120, 2**31 - 1, -(2**31)]
    polls = [(15 * rng.randrange(-50, 50), rng.choice(delays)) for _ in range(120)]
    # A stable forecast whose only revision crosses a day boundary.
    polls += [
        (1440 + minutes, 0 if minutes < 0 else 120) for minutes in range(-405, 405, 45)
    ]
    rows = [make_observation(*poll) for poll in polls + polls[:40]]
    rows += [
        {**make_observation(1, 5000), column: None}
        for column in make_observation(0, 0)
        if column != "call_timestamp"
    ]
    rng.shuffle(rows)

    for batch_id, batch in enumerate(
        [[], *(rows[offset::batches] for offset in range(batches)), []]
    ):
        alerts = absorb(
            spark, ForecastRevisions(spark, str(tmp_path)), batch_id, *batch
        )
    assert_rows_equal(
        alerts.select(
            "earlier_seen", "earlier_delay", "later_seen", "later_delay", "revision"
        ),
        [
            (
                timestamp_at(earlier),
                earlier_delay,
                timestamp_at(later),
                later_delay,
                later_delay - earlier_delay,
            )
            for (earlier, earlier_delay), (later, later_delay) in permutations(
                set(polls), 2
            )
            if 0 < later - earlier <= 45 and abs(later_delay - earlier_delay) >= 120
        ],
    )
