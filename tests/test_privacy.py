"""Anonymized copies keep every figure and no identity."""

from tests.support import canonical, tables_dir
from tidemark import jobs
from tidemark.plans import privacy
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_billing_events, read_customer_acquisition, read_customer_extracts


def test_copies_keep_the_reports_and_hide_the_departed(spark):
    source, run = tables_dir("odd"), new_run_dir(spark, "test-privacy")
    tables = {"telco_customer_raw": read_customer_extracts(spark, source), "billing_events": read_billing_events(spark, source),
              "customer_acquisition": read_customer_acquisition(spark, source)}
    privacy.anonymize_departed_customers(spark, tables, run, months=12)
    copies = privacy.anonymized_folder(spark, run)
    gone = {r.customer_id for r in privacy.departed_customers(tables["telco_customer_raw"], 12).collect()}
    assert gone
    old_ids = {name: {r.customer_id for r in table.select("customer_id").distinct().collect()} for name, table in tables.items()}
    renamed = {}
    for name, table in tables.items():
        copy = spark.read.parquet(f"{copies}/{name}.parquet")
        assert copy.columns == table.columns and copy.count() == table.count()
        ids = {r.customer_id for r in copy.select("customer_id").distinct().collect()}
        assert not ids & gone and len(ids) == len(old_ids[name])
        renamed[name] = ids - old_ids[name]
        assert len(renamed[name]) == len(gone & old_ids[name])
        assert sorted(len(i) > 20 for i in renamed[name]) == sorted(len(i) > 20 for i in gone & old_ids[name])
    assert renamed["customer_acquisition"] <= renamed["telco_customer_raw"]
    for report in (jobs.mrr_waterfall, jobs.churn_by_contract, jobs.total_charges_reconciliation):
        columns = [c for c in report(spark, source).columns if c != "customer_id"]
        before, after = (canonical(map(tuple, report(spark, folder).select(*columns).collect())) for folder in (source, copies))
        assert before == after
