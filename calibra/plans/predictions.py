"""Queries and jobs over raw predictor output (``predictor_lines``) of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.operators import predictor_runs as PR
from calibra.session import run_folder
from calibra.sinks.csv import write_table_csv
from calibra.sources import predictor as P
from calibra.sources.predictions_csv import read_predictions_csv
from calibra.sources.tables import read_table


def parsed(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_lines(read_table(spark, base, "predictor_lines"))


def prediction_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed p-value rows of every accepted distinct predictor line."""
    return P.predictions(parsed(spark, base))


def predictor_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not JSON, lack a required field or carry a malformed par."""
    return P.rejects(parsed(spark, base))


def param_unpack(spark: SparkSession, base: str) -> DataFrame:
    """Typed model key of every distinct par text, with accepted distinct lines."""
    return PR.param_unpack(P.accepted(parsed(spark, base)))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run output file: line counts, its model and time range."""
    return PR.run_summary(parsed(spark, base))


def late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that arrived after lines emitted later, and by how much."""
    return PR.late_lines(read_table(spark, base, "predictor_lines"))


def predictions_merge(spark: SparkSession, base: str) -> DataFrame:
    """Predictions table upserted by model key and molecule, latest emission winning."""
    out = run_folder(spark, "predictions_merge")
    # Repeated lines take part: one written again later must win by its later time.
    merged = PR.upsert(None, parsed(spark, base).filter("reason is null"))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*P.PREDICTION_COLUMNS, "emitted_at")


def predictions_from_runs_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse run output, quarantine rejects (``out/rejects``), write gzip CSV predictions.

    The predictions CSV (``out/predictions``) has a header line and exactly the
    prediction columns, replacing earlier output; the returned rows are read
    back by the fixed schema.
    """
    p = P.parse_lines(lines)
    P.rejects(p).write.mode("overwrite").parquet(f"{out}/rejects")
    write_table_csv(P.predictions(p), f"{out}/predictions")
    return read_predictions_csv(spark, f"{out}/predictions")


def predictions_from_runs(spark: SparkSession, base: str) -> DataFrame:
    """The prediction-collection job over all run output into a fresh run folder."""
    return predictions_from_runs_job(spark, read_table(spark, base, "predictor_lines"),
                                     run_folder(spark, "predictions_from_runs"))


# --------------------------------------------------------------------------
# SQL statements (DuckDB) of the same results, view ``predictor_lines``
# --------------------------------------------------------------------------

def _parsed_sql() -> str:
    from calibra.functions.params import PAR_PATTERN
    pat = PAR_PATTERN.replace("'", "''")
    num = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"
    return (
        "x AS (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM predictor_lines), "
        "y AS (SELECT *, json_extract_string(j, '$.molecule.\"cdk:Title\"') AS title, "
        "json_extract_string(j, '$.molecule.par') AS par, "
        "json_extract_string(j, '$.molecule.class') AS label, "
        "CASE WHEN json_type(j, '$.prediction.pValues.\"-1\"') IN " + num + " "
        "THEN CAST(json_extract(j, '$.prediction.pValues.\"-1\"') AS DOUBLE) END AS p0, "
        "CASE WHEN json_type(j, '$.prediction.pValues.\"1\"') IN " + num + " "
        "THEN CAST(json_extract(j, '$.prediction.pValues.\"1\"') AS DOUBLE) END AS p1 FROM x), "
        "z AS (SELECT *, CASE WHEN j IS NULL THEN 'not_json' "
        "WHEN title IS NULL OR par IS NULL OR p0 IS NULL OR p1 IS NULL THEN 'missing_field' "
        f"WHEN NOT regexp_matches(par, '{pat}') THEN 'bad_par' END AS reason FROM y), "
        "a AS (SELECT DISTINCT ON (path, line) * FROM z WHERE reason IS NULL), "
        f"t AS (SELECT *, regexp_extract(par, '{pat}', ['q', 's', 'hs', 'he', 'f', 'c']) AS m FROM a)")


_PARSED = _parsed_sql()
_COLS = ("m.q AS qhts, title AS molID, label, CAST(m.s AS INT) AS splitSeed, CAST(m.hs AS INT) AS heightStart, "
         "CAST(m.he AS INT) AS heightEnd, CAST(m.f AS INT) AS folds, CAST(m.c AS DOUBLE) AS cost, p0, p1")

PREDICTION_JSON_SQL = f"WITH {_PARSED} SELECT {_COLS} FROM t"
PREDICTIONS_FROM_RUNS_SQL = PREDICTION_JSON_SQL
PREDICTOR_LINE_REJECTS_SQL = f"WITH {_PARSED} SELECT line_id, path, reason FROM z WHERE reason IS NOT NULL"
PARAM_UNPACK_SQL = (f"WITH {_PARSED} SELECT par, any_value(m.q) AS qhts, any_value(CAST(m.s AS INT)) AS splitSeed, "
                    "any_value(CAST(m.hs AS INT)) AS heightStart, any_value(CAST(m.he AS INT)) AS heightEnd, "
                    "any_value(CAST(m.f AS INT)) AS folds, any_value(CAST(m.c AS DOUBLE)) AS cost, "
                    "count(*) AS n_lines FROM t GROUP BY par")
RUN_SUMMARY_SQL = (
    f"WITH {_PARSED}, acc AS (SELECT path, count(*) AS n_accepted, min(par) AS lo, max(par) AS hi FROM a GROUP BY path) "
    "SELECT z.path, count(*) AS n_lines, count(DISTINCT line) AS n_distinct, coalesce(any_value(acc.n_accepted), 0) "
    "AS n_accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, "
    "CASE WHEN any_value(acc.lo) = any_value(acc.hi) THEN any_value(acc.lo) END AS par, "
    "min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted FROM z LEFT JOIN acc USING (path) GROUP BY z.path")
LATE_LINES_SQL = (
    "WITH w AS (SELECT *, max(emitted_at) OVER (PARTITION BY path ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS before FROM predictor_lines) SELECT line_id, path, emitted_at, "
    "CAST(floor((epoch_us(before) - epoch_us(emitted_at)) / 1000000) AS BIGINT) AS lateness FROM w "
    "WHERE before > emitted_at")
PREDICTIONS_MERGE_SQL = (
    f"WITH {_PARSED}, r AS (SELECT {_COLS}, emitted_at, line_id FROM (SELECT * FROM z WHERE reason IS NULL) zz, "
    f"LATERAL (SELECT regexp_extract(par, '{__import__('calibra.functions.params', fromlist=['x']).PAR_PATTERN.replace(chr(39), chr(39) * 2)}', "
    "['q', 's', 'hs', 'he', 'f', 'c']) AS m)), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY qhts, molID, splitSeed, heightStart, heightEnd, folds, cost "
    "ORDER BY emitted_at DESC, line_id DESC) AS rn FROM r WHERE molID IS NOT NULL) "
    "SELECT qhts, molID, label, splitSeed, heightStart, heightEnd, folds, cost, p0, p1, emitted_at FROM k WHERE rn = 1")
