"""Lead summaries, contact groups, features at capture and unusual transactions, against brute force on made-up rows."""

import datetime as dt
import random

from custrank.operators.explore import LeadFilter, filtered_kpis, kpis_from_cube, lead_filter, lead_summary_cube
from custrank.operators.identity import identity_groups
from custrank.operators.unusual import unusual_transactions
from custrank.plans import jobs
from custrank.plans.inputs import RankingInputs


def test_cube_answers_every_filter_choice(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["Hot", "Medium", "Cold"]), rng.randrange(101), rng.choice(["a", "A", "b "]), rng.choice("xyz"), rng.random() * 9)
        for _ in range(300)
    ]
    columns = "lead_category string, lead_score int, customer_segment string, best_first_option string, expected_value double"
    leads = spark.createDataFrame(rows, columns)
    cube = lead_summary_cube(leads).cache()
    choices = [LeadFilter(), LeadFilter(segments=["nobody"])]
    for _ in range(4):
        low = rng.randrange(60)
        choices.append(LeadFilter(rng.sample(["Hot", "Medium", "Cold"], 2), (low, low + 40), rng.sample(["a", "A", "b "], 2), ["x", "z"]))
    for choice in choices:
        found, expected = kpis_from_cube(cube, choice).first(), filtered_kpis(lead_filter(leads, choice)).first()
        assert found[:3] == expected[:3]
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(found[3:], expected[3:]))
    assert lead_summary_cube(leads.limit(0)).count() == 0


def test_contact_groups_reach_through_long_chains(spark):
    # A chain in shuffled order, a contact that many share, and contacts that link nobody.
    names = [f"c{k:03}" for k in range(60)]
    random.Random(3).shuffle(names)
    rows = [(name, f" Person{k // 2}@x.org ", f"+{5_000_000_000 + (k + 1) // 2}") for k, name in enumerate(names)]
    rows += [(f"h{k:03}", None, "(555) 000-0000") for k in range(50)] + [("h000", "none", "(555) 000-0000")]
    rows += [("z1", "@x.org", "000"), ("z2", "@x.org", "000"), ("z3", None, None)]
    found = identity_groups(spark.createDataFrame(rows, "customer_id string, email string, phone string")).collect()
    expected = {name: ("c000", 60) for name in names} | {f"h{k:03}": ("h000", 50) for k in range(50)}
    expected |= {name: (name, 1) for name in ("z1", "z2", "z3")}
    assert {row.customer_id: (row.group_id, row.group_size) for row in found} == expected and len(found) == len(expected)


def test_features_at_capture_equal_training_features(spark, small_folder):
    inputs = RankingInputs(spark, small_folder)
    day = inputs.training_snapshot
    expected = {row.customer_id: row for row in inputs.training_features.collect()}
    captured = inputs.raw.customers.withColumn("date_of_lead", jobs.F.lit(day))
    found = jobs.feat.lead_capture_features(captured, inputs.clean).collect()
    assert len(found) == len(expected) and any(row.txn_count_365 for row in found)
    for row in found:
        for name in [x for x in row.asDict() if x.endswith(("_365", "_days"))]:
            assert abs(row[name] - expected[row.customer_id][name]) < 1e-6


def test_unusual_transactions_by_brute_force(spark):
    rng = random.Random(11)
    start, year = dt.datetime(2020, 1, 1), dt.timedelta(365)
    rows = []
    for k in range(600):
        # Few different times, so that many transactions lie exactly a year apart or at the same instant.
        time = start + dt.timedelta(rng.choice([0, 1, 2, 200, 364, 365, 366, 367]), hours=rng.choice([0, 0, 5, 23]), microseconds=rng.choice([0, 1]))
        rows.append((f"t{k}", rng.choice(["a", "b", "c"]), time, float(rng.choice([1, 2, 3, 90, 4000])), "COMPLETED"))
    odd = [(None, start, 5.0, "completed"), ("a", None, 5.0, "completed"), ("a", start, 1e9, "failed"), ("a", start, -5.0, "completed")]
    odd += [("a", start, float("nan"), "completed"), ("a", start, float("inf"), "completed"), ("a", start, None, "completed"), ("a", start, 7.0, None)]
    table = spark.createDataFrame(
        rows + [(f"odd{k}", *row) for k, row in enumerate(odd)],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, transaction_status string",
    )
    expected = {}
    for name, customer, time, amount, _ in rows:
        earlier = [x[3] for x in rows if x[1] == customer and time - year <= x[2] < time]
        if len(earlier) >= 5 and amount >= 10 * sum(earlier) / len(earlier):
            expected[name] = (len(earlier), sum(earlier) / len(earlier))
    found = {row.transaction_id: (row.earlier_transactions, row.usual_amount) for row in unusual_transactions(table, factor=10).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[x][0] == expected[x][0] and abs(found[x][1] - expected[x][1]) < 1e-9 for x in found)
