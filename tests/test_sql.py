"""Jobs compared with the DuckDB SQL stated beside their code."""

import duckdb
import pytest
from helpers import as_sorted, collected

from pricelake import jobs
from pricelake.operators.incremental import STORED_CONFLICTS_SQL
from pricelake.operators.latest import DAILY_TICK_SUMMARY_SQL, LATEST_PRICES_SQL, SNAPSHOT_VERSIONS_SQL
from pricelake.operators.quality import DUPLICATE_TICKS_SQL, MISFILED_ROWS_SQL, STREAM_PEEK_SQL
from pricelake.operators.reports import (
    CLOSE_GAPS_SQL,
    COMPACT_TICKS_SQL,
    FEED_RECONCILIATION_SQL,
    MARKET_INDEX_SQL,
    ROLLBACK_SQL,
    SYMBOL_COVERAGE_SQL,
    YEARLY_PERFORMANCE_SQL,
)
from pricelake.operators.synth import PRICE_BANDS_SQL
from pricelake.sources.queue import REDELIVERED_MESSAGES_SQL

TABLES = ["base_prices", "daily_files", "price_by_date", "tick_records", "queue_messages", "stream_prices_history"]
CASES = [
    (jobs.stored_close_conflicts, STORED_CONFLICTS_SQL),
    (jobs.latest_prices, LATEST_PRICES_SQL),
    (jobs.misfiled_rows, MISFILED_ROWS_SQL),
    (jobs.duplicate_ticks, DUPLICATE_TICKS_SQL),
    (jobs.stream_peek, STREAM_PEEK_SQL),
    (jobs.queue_redelivery, REDELIVERED_MESSAGES_SQL),
    (jobs.price_bands, PRICE_BANDS_SQL),
    (jobs.daily_tick_summary, DAILY_TICK_SUMMARY_SQL),
    (jobs.close_gaps, CLOSE_GAPS_SQL),
    (jobs.symbol_coverage, SYMBOL_COVERAGE_SQL),
    (jobs.feed_reconciliation, FEED_RECONCILIATION_SQL),
    (jobs.history_compaction, COMPACT_TICKS_SQL),
    (jobs.snapshot_versions, SNAPSHOT_VERSIONS_SQL),
    (jobs.load_rollback, ROLLBACK_SQL),
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert collected(job(spark, data_dir)) == as_sorted(duck(data_dir, sql))


@pytest.mark.parametrize("job,sql", [(jobs.yearly_performance, YEARLY_PERFORMANCE_SQL), (jobs.market_index, MARKET_INDEX_SQL)])
def test_figures_match_sql(spark, data_dir, job, sql):
    def rounded(rows):
        return as_sorted([tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in row) for row in rows])

    assert rounded(job(spark, data_dir).collect()) == rounded(duck(data_dir, sql))
