"""The physical plans keep filters at the scan, read few columns and stay on the JVM."""

import contextlib
import datetime as dt
import io
import re

from paymart.operators.metrics import global_metrics_for_days
from paymart.operators.raw_records import classify_for_days, read_raw
from paymart.plans import queries


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_pushes_day_filters_and_prunes_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tx = queries._given(spark, folder, "staging_transactions")
    rates = queries._given(spark, folder, "staging_currencies")
    text = plan(global_metrics_for_days(tx, rates, "2022-10-20", "2022-10-20"))
    assert "GreaterThanOrEqual(date_update,2022-10-20)" in text
    assert "EqualTo(status,done)" in text
    assert "country" not in text and "transaction_type" not in text
    assert "EqualTo(currency_code_with,420)" in text
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in text


def test_raw_load_parses_each_row_once(spark, data_dir):
    raw = queries._given(spark, f"{data_dir}/sf0.01", "raw_landing")
    text = plan(classify_for_days(read_raw(raw), [dt.date(2022, 10, 20)]))
    sections = re.split(r"\n\(\d+\) ", text)
    parsing = [sec.split("\n", 1)[0] for sec in sections[1:] if "from_json(" in sec]
    assert parsing and all(name.startswith("Generate") for name in parsing)
    # Once for the top level and once for the payload, each in the operator's details and in the tree above them.
    generators = [sec for sec in sections[1:] if "from_json(" in sec]
    assert len(generators) == 1 and generators[0].count("from_json(") == 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sketched_mart_needs_fewer_shuffles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tx = queries._given(spark, folder, "staging_transactions")
    rates = queries._given(spark, folder, "staging_currencies")
    exact = plan(global_metrics_for_days(tx, rates, "2022-10-01", "2022-10-31"))
    approx = plan(global_metrics_for_days(tx, rates, "2022-10-01", "2022-10-31", approx_senders=True))

    def shuffles(text):
        return len(re.findall(r"\n\(\d+\) Exchange", text))

    assert shuffles(approx) < shuffles(exact)
