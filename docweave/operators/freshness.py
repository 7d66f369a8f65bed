"""Knowledge-source freshness and the assistant's create / skip / sync decision.

Status rows are polls of each collection's sources.  A poll is the set of rows
sharing ``(collection_id, polled_at)``; aggregating per poll first spreads even
a collection polled thousands of times over many tasks, and the latest poll
per collection is then picked with a map-side ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.text import snake_case, ws_trim
from docweave.operators.search import collection_scope, item_scope

UPDATED = "KNOWLEDGE_SOURCE_STATE_UPDATED"
FAILED = "KNOWLEDGE_SOURCE_STATE_FAILED"
# Default re-sync interval: 23.5 hours in milliseconds.
DEFAULT_INTERVAL_MS = 84_600_000


def is_files_source(kind: Column) -> Column:
    return F.lower(ws_trim(kind)) == F.lit("files")


def poll_freshness(status: DataFrame) -> DataFrame:
    """Per poll: number of file sources and freshness (NULL unless all are up to date)."""
    files = is_files_source(F.col("kind"))
    bad = files & (
        F.coalesce(F.col("state") != F.lit(UPDATED), F.lit(True))
        | F.col("last_update_ms").isNull()
        | (F.col("last_update_ms") == 0)
    )
    return (
        status.dropDuplicates()
        .groupBy("collection_id", "polled_at")
        .agg(
            F.count(F.when(files, 1)).cast("int").alias("n_file_sources"),
            F.count(F.when(bad, 1)).alias("_n_bad"),
            F.max(F.when(files, F.col("last_update_ms"))).alias("_newest"),
        )
        .select(
            "collection_id",
            "polled_at",
            "n_file_sources",
            F.when((F.col("n_file_sources") > 0) & (F.col("_n_bad") == 0), F.col("_newest")).alias("freshness_ms"),
        )
    )


def freshness_history(status: DataFrame) -> DataFrame:
    """Freshness at every poll, and whether the collection was blocked then."""
    return poll_freshness(status).select(
        "collection_id", "polled_at", "freshness_ms", F.col("freshness_ms").isNull().alias("blocked")
    )


def blocked_periods(status: DataFrame, part: str = "day") -> DataFrame:
    """Runs of successive blocked polls: ``collection_id, blocked_from, last_blocked_at, freed_at, n_polls``.

    ``freed_at`` is the collection's next poll, or null while the run is open.  A collection
    polled very often is worked on in parts of time: runs that end inside a part are done
    there, and only what touches a part's edges, at most three rows, is put together after.
    """
    polls = freshness_history(status).withColumn("part", F.date_trunc(part, "polled_at"))
    inside = Window.partitionBy("collection_id", "part").orderBy("polled_at")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = polls.withColumns({
        # Free polls so far: the same number for all polls of one blocked run, and for the free poll before it.
        "run": F.count_if(~F.col("blocked")).over(so_far), "next": F.lead("polled_at").over(inside), "at_start": F.row_number().over(inside) == 1,
    })
    blocked = F.col("blocked")
    runs = numbered.groupBy("collection_id", "part", "run").agg(
        F.min(F.when(blocked, F.col("polled_at"))).alias("blocked_from"),
        F.max(F.when(blocked, F.col("polled_at"))).alias("last_blocked_at"),
        F.max_by("next", "polled_at").alias("freed_at"),
        F.count_if(blocked).alias("n_polls"),
        F.min(F.when(~blocked & F.col("at_start"), F.col("polled_at"))).alias("free_at"),
    )
    fields = ["collection_id", "blocked_from", "last_blocked_at", "freed_at", "n_polls"]
    closed = (F.col("run") > 0) & F.col("freed_at").isNotNull()
    whole = runs.where(closed & (F.col("n_polls") > 0)).select(*fields)
    # What is left: runs open at an edge of their part, and free polls that begin a part.
    edges = runs.where(~closed & (F.col("n_polls") > 0)).select(*fields, (F.col("run") > 0).alias("begins"), F.col("blocked_from").alias("at"))
    free = runs.where("free_at is not null").select(
        "collection_id", F.lit(True).alias("begins"), F.col("free_at").alias("at"), F.lit(0).cast("long").alias("n_polls"))
    along = Window.partitionBy("collection_id").orderBy("at")
    ended = F.lag(F.col("freed_at").isNotNull(), 1, True).over(along)
    joined = edges.unionByName(free, allowMissingColumns=True).withColumns({
        "new": (F.col("begins") | ended).cast("int"), "after": F.when(F.lead("n_polls").over(along) == 0, F.lead("at").over(along)),
    }).withColumn("run", F.sum("new").over(along))
    merged = joined.where("n_polls > 0").groupBy("collection_id", "run").agg(
        F.min("blocked_from").alias("blocked_from"), F.max("last_blocked_at").alias("last_blocked_at"),
        F.max_by(F.coalesce("freed_at", "after"), "at").alias("freed_at"), F.sum("n_polls").alias("n_polls"),
    )
    return whole.unionByName(merged.select(*fields))


def source_freshness(status: DataFrame) -> DataFrame:
    """Per collection, from its latest poll: file-source count and freshness."""
    return (
        poll_freshness(status)
        .groupBy("collection_id")
        .agg(F.max_by(F.struct("polled_at", "n_file_sources", "freshness_ms"), F.col("polled_at")).alias("p"))
        .select("collection_id", "p.polled_at", "p.n_file_sources", "p.freshness_ms")
    )


def source_health(status: DataFrame) -> DataFrame:
    """Per collection's latest poll: updated, failed and unknown sources, file-source time range."""
    files = is_files_source(F.col("kind"))
    ts = F.col("last_update_ms")
    timed_file = files & (ts > 0)
    per_poll = (
        status.dropDuplicates()
        .groupBy("collection_id", "polled_at")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_sources"),
            F.count(F.when(F.col("state") == UPDATED, 1)).cast("int").alias("n_updated"),
            F.count(F.when(F.col("state") == FAILED, 1)).cast("int").alias("n_failed"),
            F.count(F.when(F.col("state").isNull(), 1)).cast("int").alias("n_unknown_state"),
            F.count(F.when((F.col("state") == UPDATED) & (ts.isNull() | (ts == 0)), 1)).cast("int").alias("n_no_time"),
            F.min(F.when(timed_file, ts)).alias("oldest_files_ms"),
            F.max(F.when(timed_file, ts)).alias("newest_files_ms"),
        )
    )
    fields = ["n_sources", "n_updated", "n_failed", "n_unknown_state", "n_no_time", "oldest_files_ms", "newest_files_ms"]
    return (
        per_poll.groupBy("collection_id")
        .agg(F.max_by(F.struct(*fields), F.col("polled_at")).alias("p"))
        .select("collection_id", *[f"p.{f}" for f in fields])
    )


def sync_decision(
    assistants: DataFrame,
    status: DataFrame,
    now_ms: int,
    interval_ms: int = DEFAULT_INTERVAL_MS,
) -> DataFrame:
    """For every wanted collection: ``create``, ``unknown``, ``skip`` or ``sync``.

    Collections are matched by ``collection_id`` alone.  ``now_ms`` is an
    argument so a decision can be repeated exactly.
    """
    fresh = source_freshness(status).select("collection_id", "freshness_ms", F.lit(True).alias("_polled"))
    joined = assistants.select("collection_id").join(fresh, "collection_id", "left")
    decision = (
        F.when(F.col("_polled").isNull(), F.lit("create"))
        .when(F.col("freshness_ms").isNull(), F.lit("unknown"))
        .when(F.col("freshness_ms") >= F.lit(now_ms) - F.lit(interval_ms), F.lit("skip"))
        .otherwise(F.lit("sync"))
    )
    return joined.select("collection_id", "freshness_ms", decision.alias("decision"))


def index_sync_due(assistants: DataFrame, status: DataFrame, changes: DataFrame) -> DataFrame:
    """Per wanted collection, how many files of its volume changed since its index source last updated.

    Changed paths are counted per volume and time of their last change before
    they meet the collections, so a busy volume costs at most one row per
    commit.  Without a known update every change counts; without a volume none.
    """
    is_index = F.lower(ws_trim("kind")) == "index"
    polls = status.groupBy("collection_id", "polled_at").agg(
        F.max(F.when(is_index & (F.col("last_update_ms") > 0), F.col("last_update_ms"))).alias("indexed_ms")
    )
    latest = polls.groupBy("collection_id").agg(F.max(F.struct("polled_at", "indexed_ms"))["indexed_ms"].alias("indexed_ms"))
    paths = changes.groupBy("path").agg(F.unix_micros(F.max("_commit_timestamp")).alias("changed_us"))
    volumes = paths.groupBy(item_scope().alias("scope"), "changed_us").agg(F.count(F.lit(1)).alias("n"))
    wanted = (
        collection_scope(assistants)
        .withColumn("_row", F.monotonically_increasing_id())
        .join(latest, "collection_id", "left")
    )
    later = F.col("indexed_ms").isNull() | (F.col("changed_us") > F.col("indexed_ms") * 1000)
    counted = wanted.join(volumes, "scope", "left").groupBy("_row", "collection_id", "indexed_ms").agg(
        F.coalesce(F.sum(F.when(later, F.col("n"))), F.lit(0)).alias("n_changed_paths")
    )
    return counted.select("collection_id", "indexed_ms", "n_changed_paths", (F.col("n_changed_paths") > 0).alias("due"))


def resource_names(assistants: DataFrame) -> DataFrame:
    """Each collection's gold table, index, endpoint and assistant names."""
    source_table = F.concat(F.col("catalog_name"), F.lit("."), F.col("schema_name"), F.lit(".file_index"))
    return assistants.select(
        "collection_id",
        source_table.alias("source_table"),
        F.concat(source_table, F.lit("_search_index")).alias("index_name"),
        F.concat(snake_case(source_table), F.lit("_search")).alias("endpoint_name"),
        snake_case(
            F.concat(F.col("catalog_name"), F.lit("_"), F.col("schema_name"), F.lit("_knowledge_assistant"))
        ).alias("assistant_name"),
        snake_case(F.col("name")).alias("name_slug"),
    )


def assistant_sync(
    assistants: DataFrame,
    status: DataFrame,
    now_ms: int,
    interval_ms: int = DEFAULT_INTERVAL_MS,
) -> DataFrame:
    """Per wanted collection: names, decision, and the request it triggers.

    ``create`` asks for a collection with a files source at ``files_path`` and
    an index source on ``index_name``; ``sync`` asks to re-sync its sources;
    ``skip`` and ``unknown`` send nothing.
    """
    names = resource_names(assistants).select("collection_id", "assistant_name", "index_name")
    decided = sync_decision(assistants, status, now_ms, interval_ms)
    files_path = F.concat(
        F.lit("/Volumes/"), F.col("catalog_name"), F.lit("/"), F.col("schema_name"), F.lit("/"), F.col("volume_name")
    )
    request = F.when(F.col("decision") == "create", F.lit("create")).when(F.col("decision") == "sync", F.lit("sync"))
    return (
        assistants.select("collection_id", files_path.alias("files_path"))
        .join(names, "collection_id")
        .join(decided, "collection_id")
        .select(
            "collection_id",
            "assistant_name",
            "files_path",
            "index_name",
            "freshness_ms",
            "decision",
            request.alias("request"),
        )
    )


def assistant_requests(plan: DataFrame, assistants: DataFrame) -> DataFrame:
    """The JSON body of each create request in an :func:`assistant_sync` plan.

    A new collection gets two knowledge sources: the volume's files, and the
    search index with ``path`` as document URI and ``text`` as passage text.
    See :func:`assistant_outbox` for create and sync requests together.
    """
    creates = plan.where(F.col("request") == "create").join(
        assistants.select("collection_id", "description", "instructions"), "collection_id"
    )
    files_source = F.struct(
        F.lit("files").alias("name"),
        F.lit("files").alias("type"),
        F.struct(F.col("files_path").alias("path")).alias("files"),
    )
    index_source = F.struct(
        F.lit("vector_search_index").alias("name"),
        F.lit("index").alias("type"),
        F.struct(
            F.col("index_name").alias("name"), F.lit("path").alias("doc_uri_col"), F.lit("text").alias("text_col")
        ).alias("index"),
    )
    # Both entries share one type; the absent member is NULL and left out of the JSON.
    no_files = F.lit(None).cast(creates.select(files_source.alias("f")).schema["f"].dataType)
    no_index = F.lit(None).cast(creates.select(index_source.alias("i")).schema["i"].dataType)
    body = F.struct(
        F.col("assistant_name").alias("name"),
        F.col("description"),
        F.coalesce(F.col("instructions"), F.lit("")).alias("instructions"),
        F.array(
            F.struct(files_source.alias("files_source"), no_index.alias("index_source")),
            F.struct(no_files.alias("files_source"), index_source.alias("index_source")),
        ).alias("knowledge_sources"),
    )
    return creates.select("collection_id", F.to_json(body).alias("body"))


_FILES_SQL = "lower(trim(kind, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) = 'files'"

POLL_FRESHNESS_SQL = f"""
SELECT collection_id, polled_at,
       CAST(count(*) FILTER (WHERE {_FILES_SQL}) AS INTEGER) AS n_file_sources,
       CASE WHEN count(*) FILTER (WHERE {_FILES_SQL}) > 0
             AND count(*) FILTER (WHERE {_FILES_SQL} AND (state IS DISTINCT FROM '{UPDATED}'
                                  OR last_update_ms IS NULL OR last_update_ms = 0)) = 0
            THEN max(last_update_ms) FILTER (WHERE {_FILES_SQL}) END AS freshness_ms
FROM (SELECT DISTINCT * FROM source_status) GROUP BY collection_id, polled_at
"""

SOURCE_FRESHNESS_SQL = f"""
WITH p AS ({POLL_FRESHNESS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY polled_at DESC) AS rn FROM p)
SELECT collection_id, polled_at, n_file_sources, freshness_ms FROM r WHERE rn = 1
"""

FRESHNESS_HISTORY_SQL = f"""
SELECT collection_id, polled_at, freshness_ms, freshness_ms IS NULL AS blocked FROM ({POLL_FRESHNESS_SQL})
"""


BLOCKED_PERIODS_SQL = f"""
WITH h AS (
  SELECT *, lead(polled_at) OVER w AS next, count(*) FILTER (WHERE NOT blocked) OVER w AS run
  FROM ({FRESHNESS_HISTORY_SQL}) WINDOW w AS (PARTITION BY collection_id ORDER BY polled_at)
)
SELECT collection_id, min(polled_at) AS blocked_from, max(polled_at) AS last_blocked_at,
       arg_max(struct_pack(next), polled_at).next AS freed_at, count(*) AS n_polls
FROM h WHERE blocked GROUP BY collection_id, run
"""


def sync_decision_sql(now_ms: int, interval_ms: int = DEFAULT_INTERVAL_MS) -> str:
    return f"""
WITH f AS ({SOURCE_FRESHNESS_SQL})
SELECT a.collection_id, f.freshness_ms,
  CASE WHEN f.collection_id IS NULL THEN 'create'
       WHEN f.freshness_ms IS NULL THEN 'unknown'
       WHEN f.freshness_ms >= {now_ms} - {interval_ms} THEN 'skip'
       ELSE 'sync' END AS decision
FROM assistants a LEFT JOIN f ON a.collection_id = f.collection_id
"""


SOURCE_HEALTH_SQL = f"""
WITH p AS (
  SELECT collection_id, polled_at,
    CAST(count(*) AS INTEGER) AS n_sources,
    CAST(count(*) FILTER (WHERE state = '{UPDATED}') AS INTEGER) AS n_updated,
    CAST(count(*) FILTER (WHERE state = '{FAILED}') AS INTEGER) AS n_failed,
    CAST(count(*) FILTER (WHERE state IS NULL) AS INTEGER) AS n_unknown_state,
    CAST(count(*) FILTER (WHERE state = '{UPDATED}' AND (last_update_ms IS NULL OR last_update_ms = 0)) AS INTEGER) AS n_no_time,
    min(last_update_ms) FILTER (WHERE {_FILES_SQL} AND last_update_ms > 0) AS oldest_files_ms,
    max(last_update_ms) FILTER (WHERE {_FILES_SQL} AND last_update_ms > 0) AS newest_files_ms
  FROM (SELECT DISTINCT * FROM source_status) GROUP BY collection_id, polled_at
), r AS (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY polled_at DESC) AS rn FROM p)
SELECT collection_id, n_sources, n_updated, n_failed, n_unknown_state, n_no_time, oldest_files_ms, newest_files_ms
FROM r WHERE rn = 1
"""


def _snake_case_sql(expr: str) -> str:
    """snake_case in DuckDB: the two split rules as capture-group replacements."""
    spaced = f"regexp_replace({expr}, '[^0-9A-Za-z]+', ' ', 'g')"
    lower_upper = f"regexp_replace({spaced}, '([a-z0-9])([A-Z])', '\\1 \\2', 'g')"
    acronym = f"regexp_replace({lower_upper}, '([A-Z])([A-Z][a-z])', '\\1 \\2', 'g')"
    return f"lower(regexp_replace(trim({acronym}), ' +', '_', 'g'))"


RESOURCE_NAMES_SQL = f"""
SELECT collection_id,
       catalog_name || '.' || schema_name || '.file_index' AS source_table,
       catalog_name || '.' || schema_name || '.file_index_search_index' AS index_name,
       {_snake_case_sql("catalog_name || '.' || schema_name || '.file_index'")} || '_search' AS endpoint_name,
       {_snake_case_sql("catalog_name || '_' || schema_name || '_knowledge_assistant'")} AS assistant_name,
       {_snake_case_sql("name")} AS name_slug
FROM assistants
"""


def assistant_sync_sql(now_ms: int, interval_ms: int = DEFAULT_INTERVAL_MS) -> str:
    return f"""
WITH d AS ({sync_decision_sql(now_ms, interval_ms)})
SELECT a.collection_id,
       {_snake_case_sql("a.catalog_name || '_' || a.schema_name || '_knowledge_assistant'")} AS assistant_name,
       '/Volumes/' || a.catalog_name || '/' || a.schema_name || '/' || a.volume_name AS files_path,
       a.catalog_name || '.' || a.schema_name || '.file_index_search_index' AS index_name,
       d.freshness_ms, d.decision,
       CASE d.decision WHEN 'create' THEN 'create' WHEN 'sync' THEN 'sync' END AS request
FROM assistants a JOIN d ON a.collection_id = d.collection_id
"""


def assistant_outbox(plan: DataFrame, assistants: DataFrame) -> DataFrame:
    """Every request an :func:`assistant_sync` plan sends: ``collection_id, request, body``.

    ``create`` carries the new collection's definition; ``sync`` asks the
    named assistant to re-sync its knowledge sources; ``skip`` and ``unknown``
    send nothing.
    """
    creates = assistant_requests(plan, assistants).withColumn("request", F.lit("create"))
    syncs = plan.where(F.col("request") == "sync").select(
        "collection_id",
        F.to_json(F.struct(F.col("assistant_name").alias("name"), F.lit("sync_knowledge_sources").alias("action"))).alias(
            "body"
        ),
        F.lit("sync").alias("request"),
    )
    return creates.unionByName(syncs).select("collection_id", "request", "body")
