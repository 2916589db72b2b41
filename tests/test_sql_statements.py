"""Jobs stated in plain SQL, compared with DuckDB over the same parquet tables."""

import datetime as dt
import math

import duckdb
import pytest
from comparison import norm

from tarmac.plans import lookup, timings, topic

TABLES = ["airport_lookup", "batch_offsets", "batch_timings", "topic_messages"]

CASES = [
    ("count_by_country", lookup.count_by_country, lookup.COUNT_BY_COUNTRY_SQL),
    ("rank_countries", lookup.rank_countries, lookup.RANK_COUNTRIES_SQL),
    ("report_top_countries", lookup.report_top_countries, lookup.TOP_COUNTRIES_SQL),
    ("country_gauge", lookup.country_gauge, lookup.COUNTRY_GAUGE_SQL),
    ("duplicate_codes", lookup.duplicate_codes, lookup.DUPLICATE_CODES_SQL),
    ("country_spelling_variants", lookup.country_spelling_variants, lookup.SPELLING_VARIANTS_SQL),
    ("lookup_value_census", lookup.lookup_value_census, lookup.LOOKUP_VALUE_CENSUS_SQL),
    ("duration_histogram", timings.duration_histogram, timings.DURATION_HISTOGRAM_SQL),
    ("batch_retry_report", timings.batch_retry_report, timings.BATCH_RETRY_REPORT_SQL),
    ("dedupe_landed_messages", None, topic.DEDUPE_LANDED_SQL),
    ("redelivered_messages", topic.redelivered_messages, topic.REDELIVERED_SQL),
    ("late_messages", topic.late_messages, topic.LATE_MESSAGES_SQL),
    ("offset_gaps", topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    ("compact_topic", topic.compact_topic, topic.COMPACT_TOPIC_SQL),
    ("batch_freshness", topic.batch_freshness, topic.BATCH_FRESHNESS_SQL),
    ("hourly_message_volume", topic.hourly_message_volume_batch, topic.HOURLY_VOLUME_SQL),
]


def _cell(v):
    v = norm(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and not math.isinf(v):
        return round(v, 6)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_cell(x) for x in r) for r in res.fetchall()), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    if job is None:
        job = topic.dedupe_landed_messages
    df = job(spark, folder)
    cols, want = _duck(folder, sql)
    assert df.columns == cols
    got = sorted((tuple(_cell(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == want
