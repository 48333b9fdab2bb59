"""Queries over the landed record-file pieces (``sdf_texts``) of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.operators import molecules as MO
from calibra.operators import records as RO
from calibra.operators.common import tasks_for
from calibra.sources import sdf
from calibra.sources.tables import read_table

c = F.col

# Model id appended to records before training, for the default grid model
# (seed 10, heights 1..3, 5 folds, cost 50).
DEFAULT_MODEL_SUFFIX = "_10-1_3_5_50.0"


PIECES_PER_TASK = 500


def pieces(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sdf_texts")


def molecule_tasks(pcs: DataFrame) -> int:
    """Tasks for work on the molecules of landed pieces, which hold a few dozen records each."""
    return tasks_for(pcs, PIECES_PER_TASK)


def records(spark: SparkSession, base: str, with_id: bool = False) -> DataFrame:
    return sdf.records_from_pieces(pieces(spark, base), with_id)


def sdf_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per kept record: name, path, title, label, record."""
    return records(spark, base)


def record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records without a usable class label, with the reason and the class value."""
    return sdf.rejects_from_pieces(pieces(spark, base))


def dataset_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct data set names with file and record counts."""
    return RO.dataset_names(records(spark, base))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Kept records per data set and class, with distinct titles and class share."""
    return RO.class_counts(records(spark, base))


def title_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Titles occurring more than once in a data set."""
    return RO.title_conflicts(records(spark, base))


def file_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: contiguous pieces and a closing record marker."""
    return RO.file_completeness(pieces(spark, base))


def sdf_set_property(spark: SparkSession, base: str) -> DataFrame:
    """Every kept record with a ``par`` property naming the default model of its data set."""
    rec = records(spark, base).withColumn("par", F.concat(F.upper("name"), F.lit(DEFAULT_MODEL_SUFFIX)))
    return RO.set_property(rec, "par", c("par")).select("name", "title", "par", "record_out")


def sdf_strip_remark(spark: SparkSession, base: str) -> DataFrame:
    """Every kept record with its cdk:Remark blocks removed."""
    return RO.strip_remark(records(spark, base)).select("name", "title", "record_out", "removed")


def mol_atoms(spark: SparkSession, base: str) -> DataFrame:
    """Atoms of every kept record occurrence: name, title, idx, x, y, z, symbol."""
    return MO.atoms(records(spark, base), ["name", "title"])


def mol_bonds(spark: SparkSession, base: str) -> DataFrame:
    """Bonds of every kept record occurrence: name, title, a, b, bond_order."""
    return MO.bonds(records(spark, base), ["name", "title"])


def signature_counts(spark: SparkSession, base: str) -> DataFrame:
    """Atom signature counts of heights 0-3 per molecule."""
    return MO.signature_counts(records(spark, base), tasks=molecule_tasks(pieces(spark, base)))


def signature_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Signature vocabulary per data set and height."""
    return MO.signature_vocabulary(signature_counts(spark, base))


# --------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect, view ``sdf_texts``)
# --------------------------------------------------------------------------

_SEGMENTS = (
    "p AS (SELECT path, text_id, chunk, string_split(replace(text, chr(13) || chr(10), chr(10)), '$$$$') AS parts "
    "FROM sdf_texts), "
    "s AS (SELECT path, text_id, chunk, unnest(parts) AS seg, generate_subscripts(parts, 1) AS pos FROM p), "
    "r AS (SELECT path, text_id, chunk, pos, CASE WHEN pos > 1 OR chunk > 0 THEN regexp_replace(seg, '^\\n{1,2}', '') "
    "ELSE seg END AS record FROM s), "
    "c AS (SELECT *, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS name, "
    "regexp_replace(split_part(record, chr(10), 1), '\\s+$', '') AS title, "
    "regexp_matches(record, '(^|\\n)>  <class>(\\n|$)') AS has, "
    "regexp_extract(record, '(?:^|\\n)>  <class>\\n([^\\n]*)', 1) AS val FROM r "
    "WHERE NOT regexp_full_match(record, '\\s*')), "
    "l AS (SELECT *, CASE WHEN NOT has THEN NULL WHEN starts_with(val, '-1') THEN '-1' "
    "WHEN starts_with(val, '1') THEN '1' END AS label FROM c), "
    "k AS (SELECT name, path, title, label, record FROM l WHERE label IS NOT NULL)"
)

SDF_RECORDS_SQL = f"WITH {_SEGMENTS} SELECT * FROM k"
RECORD_REJECTS_SQL = (
    f"WITH {_SEGMENTS} SELECT name, path, title, CASE WHEN NOT has THEN 'no_class' ELSE 'bad_label' END AS reason, "
    "CASE WHEN has THEN regexp_replace(val, '\\s+$', '') END AS value FROM l WHERE label IS NULL")
DATASET_NAMES_SQL = (f"WITH {_SEGMENTS} SELECT name, count(DISTINCT path) AS n_files, count(*) AS n_records "
                     "FROM k GROUP BY name")
CLASS_COUNTS_SQL = (f"WITH {_SEGMENTS}, g AS (SELECT name, label, count(*) AS n, count(DISTINCT title) AS n_titles "
                    "FROM k GROUP BY ALL) SELECT *, n / sum(n) OVER (PARTITION BY name) AS share FROM g")
TITLE_CONFLICTS_SQL = (
    f"WITH {_SEGMENTS} SELECT name, title, count(*) AS n_occurrences, count(DISTINCT record) AS n_texts, "
    "count(DISTINCT label) AS n_labels, count(DISTINCT path) AS n_files FROM k GROUP BY ALL HAVING count(*) > 1")
FILE_COMPLETENESS_SQL = (
    "WITH t AS (SELECT *, replace(text, chr(13) || chr(10), chr(10)) AS x FROM sdf_texts), "
    "e AS (SELECT path, arg_max(regexp_matches(x, '\\$\\$\\$\\$\\n*$'), struct_pack(a := chunk, b := text_id)) "
    "FILTER (WHERE NOT regexp_full_match(x, '\\n*')) AS ends FROM t GROUP BY path) "
    "SELECT path, count(*) AS n_pieces, max(chunk) AS max_chunk, max(chunk) + 1 - count(DISTINCT chunk) AS gaps, "
    "count(*) - count(DISTINCT chunk) AS repeated_chunks, coalesce(any_value(e.ends), false) AS ends_with_marker, "
    "min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM t JOIN e USING (path) GROUP BY path")
SDF_SET_PROPERTY_SQL = (
    f"WITH {_SEGMENTS} SELECT name, title, upper(name) || '{DEFAULT_MODEL_SUFFIX}' AS par, "
    f"record || '>  <par>' || chr(10) || upper(name) || '{DEFAULT_MODEL_SUFFIX}' || chr(10) || chr(10) AS record_out "
    "FROM k")

_LINES = ("m AS (SELECT name, title, string_split(record, chr(10)) AS lines FROM k), "
          "n AS (SELECT *, TRY_CAST(trim(substr(lines[4], 1, 3)) AS INT) AS A, "
          "TRY_CAST(trim(substr(lines[4], 4, 3)) AS INT) AS B FROM m), "
          "ok AS (SELECT * FROM n WHERE A >= 0 AND B >= 0 AND len(lines) >= A + B + 4)")
MOL_ATOMS_SQL = (
    f"WITH {_SEGMENTS}, {_LINES}, u AS (SELECT name, title, unnest(lines[5:4 + A]) AS line, "
    "generate_subscripts(lines[5:4 + A], 1) AS idx FROM ok WHERE A > 0) "
    "SELECT name, title, CAST(idx AS INT) AS idx, TRY_CAST(trim(substr(line, 1, 10)) AS DOUBLE) AS x, "
    "TRY_CAST(trim(substr(line, 11, 10)) AS DOUBLE) AS y, TRY_CAST(trim(substr(line, 21, 10)) AS DOUBLE) AS z, "
    "replace(substr(line, 32, 3), ' ', '') AS symbol FROM u")
MOL_BONDS_SQL = (
    f"WITH {_SEGMENTS}, {_LINES}, u AS (SELECT name, title, unnest(lines[5 + A:4 + A + B]) AS line FROM ok "
    "WHERE B > 0) SELECT name, title, TRY_CAST(trim(substr(line, 1, 3)) AS INT) AS a, "
    "TRY_CAST(trim(substr(line, 4, 3)) AS INT) AS b, TRY_CAST(trim(substr(line, 7, 3)) AS INT) AS bond_order FROM u")


def signature_sql(max_height: int = 3) -> str:
    parts = [
        f"WITH {_SEGMENTS}, mol AS (SELECT name, title, any_value(record) AS record FROM k GROUP BY ALL "
        "HAVING count(DISTINCT record) = 1), "
        "m AS (SELECT name, title, string_split(record, chr(10)) AS lines FROM mol), "
        "n AS (SELECT *, TRY_CAST(trim(substr(lines[4], 1, 3)) AS INT) AS A, "
        "TRY_CAST(trim(substr(lines[4], 4, 3)) AS INT) AS B FROM m), "
        "ok AS (SELECT * FROM n WHERE A >= 0 AND B >= 0 AND len(lines) >= A + B + 4), "
        "atm AS (SELECT name, title, generate_subscripts(lines[5:4 + A], 1) AS idx, "
        "replace(substr(unnest(lines[5:4 + A]), 32, 3), ' ', '') AS symbol FROM ok WHERE A > 0), "
        "bd AS (SELECT name, title, TRY_CAST(trim(substr(line, 1, 3)) AS INT) AS a, "
        "TRY_CAST(trim(substr(line, 4, 3)) AS INT) AS b, TRY_CAST(trim(substr(line, 7, 3)) AS INT) AS o "
        "FROM (SELECT name, title, unnest(lines[5 + A:4 + A + B]) AS line FROM ok WHERE B > 0)), "
        "nb0 AS (SELECT name, title, a AS idx, b AS nbr, o FROM bd UNION ALL "
        "SELECT name, title, b AS idx, a AS nbr, o FROM bd WHERE a <> b), "
        "nb AS (SELECT nb0.* FROM nb0 SEMI JOIN atm ON nb0.name = atm.name AND nb0.title = atm.title "
        "AND nb0.nbr = atm.idx), "
        "s0 AS (SELECT name, title, idx, symbol AS sig FROM atm)"]
    for h in range(1, max_height + 1):
        parts.append(
            f"e{h} AS (SELECT nb.name, nb.title, nb.idx, list_sort(list(CAST(nb.o AS VARCHAR) || s.sig)) AS l "
            f"FROM nb JOIN s{h - 1} s ON nb.name = s.name AND nb.title = s.title AND nb.nbr = s.idx GROUP BY ALL), "
            f"s{h} AS (SELECT atm.name, atm.title, atm.idx, atm.symbol || '(' || coalesce(array_to_string(e.l, ','), '') "
            f"|| ')' AS sig FROM atm LEFT JOIN e{h} e ON atm.name = e.name AND atm.title = e.title AND atm.idx = e.idx)")
    union = " UNION ALL ".join(f"SELECT name, title, {h} AS height, sig FROM s{h}" for h in range(max_height + 1))
    return ", ".join(parts) + f", allsig AS ({union}) " \
        "SELECT name, title, CAST(height AS INT) AS height, sig, count(*) AS n FROM allsig GROUP BY ALL"


SIGNATURE_COUNTS_SQL = signature_sql()
SIGNATURE_VOCABULARY_SQL = (f"WITH sc AS ({SIGNATURE_COUNTS_SQL}) SELECT name, height, sig, count(*) AS n_mols, "
                            "sum(n) AS n_atoms FROM sc GROUP BY ALL")
