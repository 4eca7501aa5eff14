"""Queries compared with the DuckDB SQL that states them, over the sf0.01 tables."""

import os

import duckdb
import pandas as pd
import pytest

from eventfold import jobs, sql_statements

QUERIES = {
    "select_sources": jobs.select_sources_job,
    "match_event_rules": jobs.match_event_rules,
    "report_rule_conflicts": jobs.report_rule_conflicts,
    "rank_conditional_rules": jobs.rank_conditional_rules,
    "attach_static_contexts": jobs.attach_static_contexts,
    "report_classification": jobs.report_classification,
    "report_top_events": jobs.report_top_events,
    "reconcile_counts": jobs.reconcile_counts,
    "report_source_volume": jobs.report_source_volume,
    "report_scale": jobs.report_scale,
    "report_health": jobs.report_health,
    "report_daily_quality": jobs.report_daily_quality,
    "report_event_time_anomalies": jobs.report_event_time_anomalies,
    "report_arrival_delay": jobs.report_arrival_delay,
    "report_completeness": jobs.report_completeness,
    "report_context_coverage": jobs.report_context_coverage,
    "report_schema_uris": jobs.report_schema_uris,
    "report_context_status": jobs.report_context_status,
    "report_ui_payloads": jobs.report_ui_payloads,
    "report_email_payloads": jobs.report_email_payloads,
    "rename_events": jobs.rename_events,
    "classify_event_type": jobs.classify_event_type,
    "resolve_app_id": jobs.resolve_app_id,
    "report_unclassified_relations": jobs.report_unclassified_relations,
    "report_dedupe_losses": jobs.report_dedupe_losses,
    "report_event_name_variants": jobs.report_event_name_variants,
    "sessionize_events": jobs.sessionize_events,
    "active_rules": jobs.active_rules,
    "passthrough_columns": jobs.passthrough_columns,
    "report_unused_aliases": jobs.report_unused_aliases,
    "report_cast_errors": jobs.report_cast_errors,
    "stitch_user_identities": jobs.stitch_user_identities,
    "evaluate_conditions": jobs.evaluate_conditions,
    "evaluate_conditions_general": jobs.evaluate_conditions_general,
    "report_context_accuracy": jobs.report_context_accuracy,
    "report_acceptance": jobs.report_acceptance,
    "report_payload_shapes": jobs.report_payload_shapes,
}


def _cell(x):
    if x is None or (not isinstance(x, (list, tuple)) and pd.isna(x)):
        return None
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.isoformat()
    if isinstance(x, float) and x == int(x):
        return int(x)
    return x


def _rows(df: pd.DataFrame):
    return sorted((tuple(_cell(x) for x in r) for r in df.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(sql_statements.SQL_STATEMENTS))
def test_query_matches_sql(spark, sf001, duck, name):
    want = duck.sql(sql_statements.SQL_STATEMENTS[name]).df()
    got = QUERIES[name](spark, sf001).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
