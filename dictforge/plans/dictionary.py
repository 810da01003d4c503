"""Dictionary jobs: each reads the tables of ``base_dir`` and returns a DataFrame.

Jobs that store results write entity tables through :class:`EntityStore` into a
fresh run folder below the session's checkpoint root (or a given ``store_root``)
and return what they stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dictforge.functions import keys as K
from dictforge.operators import dictionary as ops
from dictforge.operators import entities as ent
from dictforge.operators.indexing import with_position
from dictforge.operators.quality import rule_usage, validation_flags, version_diff
from dictforge.session import new_run_folder, new_run_id, run_concurrently
from dictforge.sources.entity_store import EntityStore
from dictforge.sources.tables import Tables

DEFAULT_VERSION = 242
DEFAULT_ENV = "MAIN"


def _dd(spark, base_dir):
    return Tables(spark, base_dir).dict_columns


# ---------------------------------------------------------------- row-level jobs


def filter_dictionary(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                      not_in=ops.STAGE_EXCLUDED_COLUMNS, not_like="%RECORD_KEY") -> DataFrame:
    """Dictionary rows of version ``v`` with a staging table and a staging column not in ``not_in``
    and not matching ``not_like``."""
    return ops.filter_dictionary(_dd(spark, base_dir), v, not_in, not_like).select(
        "dd_id", F.col("FileSource").alias("file_source"),
        F.col("LegacyTableName").alias("legacy_table_name"),
        F.col("LegacyColumnName").alias("legacy_column_name"))


def drop_system_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dd_id, profile) of the rows each profile keeps: 'record' without system columns and history
    rows, 'stage' without system, history-date and key columns."""
    return ops.drop_system_columns(_dd(spark, base_dir))


def lookup_with_default(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Rule function ('No Rule' by default) and type override (else the SQL type) of each row of
    version ``v``."""
    t = Tables(spark, base_dir)
    return ops.lookup_with_default(t.dict_columns, t.conversion_rules, t.type_overrides, v)


def history_twin_join(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Each row of version ``v`` with its twins in the history file of the same version."""
    return ops.history_twin_join(_dd(spark, base_dir), v)


def sibling_exists_join(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Non-repeating rows of version ``v``, flagged when their file and record type also have
    repeating rows."""
    return ops.sibling_exists_join(_dd(spark, base_dir), v)


def partition_flags(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                    source_env: str = DEFAULT_ENV) -> DataFrame:
    """Group-wide Y/N flags of each row of version ``v`` in ``source_env``: repeating table,
    repeating staging table, memory-optimised."""
    return ops.partition_flags(_dd(spark, base_dir), v, source_env)


def distinct_by_expressions(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Distinct (file, translated record type) of version ``v``."""
    return ops.distinct_by_expressions(_dd(spark, base_dir), v)


def combination_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count per (record type, history flag), rows with a null in either dropped."""
    return ops.combination_counts(_dd(spark, base_dir), ["RecordType", "IsHistoryTable"],
                                  ["record_type", "is_history_table"])


def union_branches(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION) -> DataFrame:
    """Live then history (file, column) lists of version ``v``, duplicates kept."""
    return ops.union_branches(_dd(spark, base_dir), v)


def highest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest dictionary version present."""
    return ops.highest_version(_dd(spark, base_dir))


def composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse and staging row keys of every dictionary row."""
    return _dd(spark, base_dir).select(
        "dd_id",
        K.join_key("VersionNumber", "FileSource", "TableName", K.pad3("SequenceNumber")).alias("dw_key"),
        K.join_key("VersionNumber", "FileSource", "LegacyTableName", "LegacyColumnName").alias("stage_key"))


def blank_to_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record types and translated record types with null or blank values replaced by their
    sentinels."""
    return _dd(spark, base_dir).select(
        "dd_id",
        K.blank_to_sentinel("RecordType", K.NO_RECTYPE, also=("Blank Rectype",)).alias("record_type"),
        K.blank_to_sentinel("RecordTypeTranslated", K.NO_RECTYPE_VALUE).alias("rectype_value"))


def normalize_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pascal, lower-camel, staging and accessor names of every distinct column name."""
    names = _dd(spark, base_dir).select(F.col("ColumnName").alias("column_name")).distinct()
    j = K.java_name("column_name")
    return names.select("column_name", j.alias("java_name"), K.lower_first(j).alias("model_name"),
                        K.stage_name("column_name").alias("stage_name"),
                        K.accessor_name("column_name").alias("accessor_name"))


def version_from_path(paths: DataFrame) -> DataFrame:
    """Version of each workbook path in ``paths`` (column ``path``)."""
    return paths.select("path", K.version_from_path("path").alias("version"))


# ---------------------------------------------------------------- entity builders


def source_entities(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                    env: str = DEFAULT_ENV) -> DataFrame:
    """Files of version ``v`` with their discriminator columns, keyed ``env-v``."""
    t = Tables(spark, base_dir)
    return ops.source_entities_of_version(t.dict_columns, t.dict_tables, t.dict_rectypes, v, env)


def current_source_entities(spark: SparkSession, base_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Files of the current dictionary rows with their discriminator columns, keyed ``env``."""
    t = Tables(spark, base_dir)
    return ops.current_source_entities(t.dict_columns, t.dict_tables, t.dict_rectypes, env)


def active_sources(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION, env: str = DEFAULT_ENV,
                   include_history: bool = False) -> DataFrame:
    """Files and discriminators of the active source entities of version ``v``, history files left
    out unless asked."""
    return ops.active_sources(source_entities(spark, base_dir, v, env), f"{env}-{int(v)}", include_history)


def preview_top(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION, env: str = DEFAULT_ENV,
                n: int = 10) -> DataFrame:
    """The first ``n`` source entities of each branch (live, history) by key.

    Each branch is an ``orderBy().limit(n)``, which Spark runs as a per-partition
    top-n followed by a merge of at most n rows per partition.
    """
    t = Tables(spark, base_dir)
    src = ops.source_entities_of_version(t.dict_columns, t.dict_tables, t.dict_rectypes, v, env,
                                         with_branch=True)
    parts = []
    for branch in ("live", "history"):
        top = (src.where(F.col("_branch") == branch).select("row_key", "rectype")
               .orderBy("row_key", "rectype").limit(n))
        parts.append(with_position(top, ["row_key", "rectype"]).select(
            F.lit(branch).alias("branch"), F.col("position").cast("int"), "row_key", "rectype"))
    return parts[0].unionByName(parts[1])


def stage_entities(spark: SparkSession, base_dir: str, v: int | None = DEFAULT_VERSION,
                   env: str = DEFAULT_ENV) -> DataFrame:
    """Distinct staging columns of version ``v`` (every version when None), numbered within their
    table."""
    return ops.stage_entities(_dd(spark, base_dir), v, env)


def stage_single_table_entities(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                                env: str = DEFAULT_ENV) -> DataFrame:
    """One staging entity per row of version ``v``, child tables folded into their base per
    translated record type."""
    return ops.stage_single_table_entities(_dd(spark, base_dir), v, env)


def dw_entities(spark: SparkSession, base_dir: str, v: int | None = DEFAULT_VERSION, env: str = DEFAULT_ENV,
                source_env: str = DEFAULT_ENV) -> DataFrame:
    """Warehouse column entities of version ``v`` (every version when None) from ``source_env``."""
    t = Tables(spark, base_dir)
    return ops.dw_entities(t.dict_columns, t.conversion_rules, t.type_overrides, v, env, source_env)


def dw_sources(spark: SparkSession, base_dir: str, v: int | None = DEFAULT_VERSION,
               env: str = DEFAULT_ENV) -> DataFrame:
    """Distinct non-repeating warehouse tables of version ``v`` per file and translated record
    type."""
    return ops.dw_sources(_dd(spark, base_dir), v, env)


def conversion_rule_entities(spark: SparkSession, base_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Conversion rules as entities keyed by rule name."""
    return ops.conversion_rule_entities(Tables(spark, base_dir).conversion_rules, env)


# ---------------------------------------------------------------- stored entity tables


def list_versions(spark: SparkSession, base_dir: str, env: str = DEFAULT_ENV,
                  store_root: str | None = None) -> DataFrame:
    """Index the versions of the stage table (all versions) into the versions
    partition ``env``, replacing that partition, and return it."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "list_versions"))
    stage = stage_entities(spark, base_dir, None, env)
    if not store.exists("stage"):
        store.write("stage", stage)
    versions = ops.list_versions(store.read("stage"), env)
    current = store.read("versions", versions.schema)
    store.write("versions", ent.replace_partition(current, env, versions))
    return ent.partition_scan(store.read("versions"), env)


PUBLISH_STEPS = ("sources", "stage", "dw_columns", "dw_sources", "versions")


def _publish_order(step: str) -> list[Column | str]:
    """Which of several rows of one key an entity table keeps: the greatest in these. A
    file's discriminator goes before the note that a table of it has none."""
    if step == "sources":
        return [F.col("rectype") != K.NO_RECTYPE, "rectype"]
    return ["sequence_number"] if step == "stage" else []


def _version_of(step: str) -> Column:
    """The version an entity of a published table belongs to."""
    if step == "sources":
        return F.substring_index("partition_key", "-", -1)
    return F.substring_index("row_key", "-", 1)


def _publish_versions(spark: SparkSession, base_dir: str, versions: list[int], env: str, source_env: str,
                     store: EntityStore, run_id: str, steps: tuple[str, ...] = PUBLISH_STEPS) -> None:
    """Upsert the entities of ``versions`` into the four entity tables, then rebuild the
    version index and store the highest version.

    Tables are divided by environment and version, and only the parts asked for are
    written; nothing is written without entities. The four tables are written as
    concurrent jobs. Steps that the commit log lists for ``run_id`` are skipped.
    """
    t = Tables(spark, base_dir)
    dd, asked = t.dict_columns, t.dict_columns.where(F.col("VersionNumber").isin(versions))
    done = store.completed_steps(run_id)

    def sources() -> DataFrame:
        each = [ops.source_entities_of_version(dd, t.dict_tables, t.dict_rectypes, v, env) for v in versions]
        return reduce(DataFrame.unionByName, each)

    builders = {
        "sources": sources,
        "stage": lambda: ops.stage_entities(asked, None, env),
        "dw_columns": lambda: ops.dw_entities(asked, t.conversion_rules, t.type_overrides, None, env, source_env),
        "dw_sources": lambda: ops.dw_sources(asked, None, env),
    }

    def publish_table(step: str) -> None:
        updates, order = builders[step](), _publish_order(step)
        if store.is_whole(step):
            store.write(step, ent.upsert(store.read(step), updates, order), run_id=run_id, step=step)
            return
        current = store.read(step, updates.schema, [f"{env}-{v}" for v in versions])
        part = F.concat(F.lit(f"{env}-"), _version_of(step))
        store.write_parts(step, ent.upsert(current, updates, order).withColumn("_part", part), "_part", run_id, step)

    run_concurrently(publish_table, [s for s in builders if s in steps and s not in done])
    if "versions" in steps and "versions" not in done and store.exists("stage"):
        index = ops.list_versions(ent.partition_scan(store.read("stage"), env), env)
        current = store.read("versions", index.schema)
        store.write("versions", ent.replace_partition(current, env, index), run_id=run_id, step="versions")
    if set(steps) >= set(PUBLISH_STEPS) and "highest_version" not in done and not asked.isEmpty():
        store.write("highest_version", ops.highest_version(dd), run_id=run_id, step="highest_version", cluster_by=None)


def publish_dictionary_version(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                               env: str = DEFAULT_ENV, source_env: str = DEFAULT_ENV,
                               store_root: str | None = None, run_id: str | None = None,
                               steps: tuple[str, ...] = PUBLISH_STEPS) -> DataFrame:
    """Publish one dictionary version: source, stage, warehouse-column and
    warehouse-source entity tables, then the version index and highest version.

    Each table is upserted (whole entity replaced, one row per key) and committed
    atomically. The commit log records each completed step under ``run_id`` (a fresh id
    unless given), so a rerun with the stopped run's id skips completed tables and redoes
    the others from scratch, leaving no duplicates and no partial table visible.
    Returns the entities stored per table; a version without dictionary rows writes
    nothing and reports 0.
    """
    store = EntityStore(spark, store_root or new_run_folder(spark, "publish"))
    empty = Tables(spark, base_dir).dict_columns.where(F.col("VersionNumber") == int(v)).isEmpty()
    if not empty:
        _publish_versions(spark, base_dir, [int(v)], env, source_env, store, run_id or new_run_id("publish"), steps)
    rows = [(s, 0 if empty else sum(e["rows"] for e in store.current(s).values())) for s in PUBLISH_STEPS if s in steps]
    return spark.createDataFrame(rows, "entity_table string, rows bigint")


def publish_dictionary_versions(spark: SparkSession, base_dir: str, versions: list[int] | None = None,
                                env: str = DEFAULT_ENV, source_env: str = DEFAULT_ENV, store_root: str | None = None,
                                run_id: str | None = None) -> DataFrame:
    """Publish several dictionary versions in one run (all in the dictionary unless given)
    and rebuild the version index once.

    Files of versions not asked for stay untouched. A rerun with the same ``run_id``
    finishes a run that stopped. Returns the entities of each version and table; a
    version without dictionary rows gives 0 and stores nothing.
    """
    present = {r[0] for r in Tables(spark, base_dir).dict_columns.select("VersionNumber").distinct().collect()}  # a row per version
    asked = sorted(set(present if versions is None else map(int, versions)))
    store = EntityStore(spark, store_root or new_run_folder(spark, "publish"))
    found = [v for v in asked if v in present]
    if found:
        _publish_versions(spark, base_dir, found, env, source_env, store, run_id or new_run_id("publish"))
    counts = []
    for step in PUBLISH_STEPS:
        if step != "versions" and not store.is_whole(step):
            stored = {int(part.rsplit("-", 1)[1]): e["rows"] for part, e in store.current(step).items() if part.startswith(f"{env}-")}
        elif store.exists(step):
            table = store.read(step)
            keys = table.where(F.col("partition_key").startswith(f"{env}-") if step == "sources" else F.col("partition_key") == env)
            stored = {int(r[0]): r[1] for r in keys.groupBy(_version_of(step)).count().collect()}  # a row per version
        else:
            stored = {}
        counts += [(step, v, stored.get(v, 0) if v in present else 0) for v in asked]
    return spark.createDataFrame(counts, "entity_table string, version int, rows bigint")


def delete_versions(spark: SparkSession, base_dir: str, v: int = 243, env: str = DEFAULT_ENV,
                    and_later: bool = True, store_root: str | None = None) -> DataFrame:
    """Purge version ``v`` (and later ones) from the stage, warehouse-column and
    warehouse-source tables and report what remains per version.

    Tables are divided by environment and version, so a purge takes whole parts out and
    rewrites none. A table stored as a whole is rewritten without the version.
    """
    t = Tables(spark, base_dir)
    dd = t.dict_columns
    store = EntityStore(spark, store_root or new_run_folder(spark, "delete_versions"))
    tables = {
        "stage": lambda: ops.stage_entities(dd, None, env),
        "dw_columns": lambda: ops.dw_entities(dd, t.conversion_rules, t.type_overrides, None, env),
        "dw_sources": lambda: ops.dw_sources(dd, None, env),
    }

    def purge(name: str) -> DataFrame:
        if not store.exists(name) and not any(e["table_name"] == name for e in store.entries()):
            part = F.concat(F.lit(f"{env}-"), _version_of(name))
            store.write_parts(name, tables[name]().withColumn("_part", part), "_part")
        if store.is_whole(name):
            store.write(name, ent.purge_versions(store.read(name), v, and_later))
        elif 100 <= int(v) <= 999:
            stored = {part: int(part.rsplit("-", 1)[1]) for part in store.current(name)}
            store.drop_parts(name, [part for part, u in stored.items() if u == int(v) or and_later and u > int(v)])
        return (store.read(name, tables[name]().schema).groupBy(ent.row_key_version().alias("version"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("entity_table"), "version", "rows"))

    # The three tables are independent: they are written and purged concurrently.
    remaining = run_concurrently(purge, list(tables))
    return remaining[0].unionByName(remaining[1]).unionByName(remaining[2])


def entity_prefix_scan(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION, name: str = "ACCT7",
                       env: str = DEFAULT_ENV, store_root: str | None = None) -> DataFrame:
    """Warehouse column entities of version ``v`` and file ``name`` by row-key
    range over the stored table of all versions, with their count."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "prefix_scan"))
    if not store.exists("dw_columns"):
        t = Tables(spark, base_dir)
        dw = ops.dw_entities(t.dict_columns, t.conversion_rules, t.type_overrides, None, env)
        store.write("dw_columns", ent.latest_per_key(dw, ["row_key"], []), cluster_by=("row_key",))
    hits = ent.prefix_scan(store.read("dw_columns"), f"{int(v)}-{name}").select(
        "row_key", "table_name", "column_name")
    return hits.withColumn("n", hits.select(F.count(F.lit(1))).scalar())


def scan_all_source_columns(spark: SparkSession, base_dir: str, v: int = DEFAULT_VERSION,
                            env: str = DEFAULT_ENV) -> DataFrame:
    """Stage entities of every active file of version ``v``, history files included, by
    row-key range, with the number of entities of the file."""
    files = active_sources(spark, base_dir, v, env, include_history=True).select("file_source").distinct()
    keys = stage_entities(spark, base_dir, None, env).select("row_key").distinct()
    found = ent.prefix_scan_all(keys, files.select(F.concat(F.lit(f"{int(v)}-"), "file_source").alias("prefix")))
    return found.select(F.substring("prefix", len(str(int(v))) + 2, 1 << 30).alias("file_source"), "row_key",
                        F.count(F.lit(1)).over(Window.partitionBy("prefix")).alias("n"))


def dictionary_validation(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Flag dictionary rows that would publish badly, and write them apart for review."""
    t = Tables(spark, base_dir)
    store = EntityStore(spark, store_root or new_run_folder(spark, "dictionary_validation"))
    store.write("flagged_rows", validation_flags(t.dict_columns, t.conversion_rules),
                cluster_by=("check_name", "dd_id"))
    return store.read("flagged_rows")


def dictionary_version_diff(spark: SparkSession, base_dir: str, a: int = 242, b: int = 243) -> DataFrame:
    """Columns added, removed or changed in type between versions ``a`` and ``b``."""
    return version_diff(_dd(spark, base_dir), a, b)


def replace_source_partition(spark: SparkSession, base_dir: str, target: DataFrame, v: int = DEFAULT_VERSION,
                             env: str = DEFAULT_ENV, store_root: str | None = None) -> DataFrame:
    """Store ``target`` as the source entity table, then empty partition
    ``env-v`` and refill it with the source entities of version ``v``; other
    partitions are left untouched. Returns the resulting table."""
    store = EntityStore(spark, store_root or new_run_folder(spark, "replace_partition"))
    if not store.exists("sources"):
        store.write("sources", target)
    fresh = source_entities(spark, base_dir, v, env)
    store.write("sources", ent.replace_partition(store.read("sources"), f"{env}-{int(v)}", fresh))
    return store.read("sources")


def conversion_rule_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule name with the dictionary rows and versions naming it and its status."""
    t = Tables(spark, base_dir)
    return rule_usage(t.dict_columns, t.conversion_rules)
