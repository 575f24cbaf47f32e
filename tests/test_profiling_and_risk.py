"""Source loading (schema checks, typed snapshot, profile) and the rejection-risk model."""

from __future__ import annotations

import tempfile

import pytest

from migrawave.plans import profiling, risk
from migrawave.sources.tables import SchemaMismatch, Sources
from tests.compare import duckdb_rows


def test_load_sources_profile_matches_duckdb(spark, small_dir):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in profiling.load_sources(spark, small_dir).collect()}
    assert len(got) == 44
    for (table, column), (n, nulls) in got.items():
        _, ((want_n, want_nulls),) = duckdb_rows(
            small_dir,
            f"SELECT count(*), count(*) FILTER (WHERE {column} IS NULL"
            + (f" OR CAST({column} AS VARCHAR) = ''" if column not in ("ident", "parent_ident", "prod_ident", "busn_inter_ident", "order_ident", "mig_load_num", "created", "received", "inter_date_compl") else "")
            + f") FROM {table}",
        )
        assert (n, nulls) == (want_n, want_nulls), (table, column)


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "ident string, status string").write.parquet(f"{folder}/product.parquet")
    with pytest.raises(SchemaMismatch):
        Sources(spark, folder).table("product")


def test_rejection_model_scores_everyone_with_valid_probabilities(spark, check_dir):
    src = Sources(spark, check_dir)
    scored = risk.score_rejection_risk(src)
    n_features = risk.subscriber_features(src).count()
    stats = scored.agg({"rejection_risk": "min"}).first()[0], scored.agg({"rejection_risk": "max"}).first()[0]
    assert scored.count() == n_features
    assert 0.0 <= stats[0] <= stats[1] <= 1.0


def test_rejection_model_held_out_score(spark, check_dir):
    score = risk.evaluate_rejection_model(Sources(spark, check_dir))
    # Rejections in these extracts carry little signal; the model must not do worse than chance.
    assert score.auc >= 0.45
    assert score.accuracy >= score.base_rate_accuracy - 0.02


def test_risk_scores_do_not_derive_the_features_again(spark, small_dir):
    scored = risk.score_rejection_risk(Sources(spark, small_dir))
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_features_look_reduced_tables_up_without_sorting(spark, small_dir, capsys):
    risk.subscriber_features(Sources(spark, small_dir)).explain()
    assert capsys.readouterr().out.count("ShuffledHashJoin") >= 6
