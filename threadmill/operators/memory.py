"""Long-term memory: one JSON object per user and key, with similarity search scoped to each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from threadmill.functions.strict_json import with_parsed_json
from threadmill.functions.text import ordered_string_agg, sql_literal
from threadmill.functions.vectors import VECTOR
from threadmill.models.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    require_same_embedder,
)
from threadmill.operators.lookup import skew_safe_semi_join, lookup
from threadmill.operators.nearest import nearest_in_cells
from threadmill.operators.ordered import OrderedGroups, lag_value
from threadmill.session import (
    materialize,
    materialize_if_large,
    spread,
    run_concurrently,
)
from threadmill.sources.saved import UpsertTable

MEMORIES_PER_SEARCH = 5
MEMORY_TEXT = "concat(memory_key, ' ', value_json)"

# User namespace prefix and the response messages of the memory tools.
NAMESPACE_PREFIX = "user_memories."
SAVE_NO_USER = "Cannot save memory - no user_id provided."
SAVE_INVALID_JSON = "Failed: Invalid JSON format"
SAVE_NOT_OBJECT = "Failed: memory_data must be a JSON object, not %s"
SAVE_DONE = "Successfully saved memory with key '%s'."
RECALL_NO_USER = "Memory not available - no user_id provided."
RECALL_NOTHING = "No memories found for this user."
RECALL_FOUND = "Found %d relevant memories:\n%s"
RECALL_LINE = "- [%s]: %s"

_LOG = "log"


def namespace_sql(user_id: str, rewrite_dots: bool = True) -> str:
    """Return SQL for a user's namespace, null if there is no user. With ``rewrite_dots``, a.b and a-b collide."""
    name = f"replace({user_id}, '.', '-')" if rewrite_dots else user_id
    return f"concat('{NAMESPACE_PREFIX}', nullif({name}, ''))"


def validate_saves(saves: DataFrame, rewrite_dots: bool = True) -> DataFrame:
    """Add ``namespace``, ``status`` and the save tool's ``message`` to each save. Rejected rows are retained.

    The input must have ``user_id``, ``memory_key`` and ``value_json``. Valid rows get the status ``saved``.
    """
    status = r"""CASE
        WHEN namespace IS NULL THEN 'no_user'
        WHEN memory_key IS NULL OR value_json IS NULL THEN 'missing_argument'
        WHEN _parsed IS NULL THEN 'invalid_json'
        WHEN value_json RLIKE r'\A\s*\{' THEN 'saved'
        ELSE 'not_object' END"""
    type_name = r"""CASE regexp_extract(value_json, r'\S', 0)
        WHEN '[' THEN 'list' WHEN '"' THEN 'str' WHEN 't' THEN 'bool' WHEN 'f' THEN 'bool' WHEN 'n' THEN 'NoneType'
        ELSE if(value_json RLIKE '[.eE]', 'float', 'int') END"""
    message = f"""CASE status
        WHEN 'no_user' THEN {sql_literal(SAVE_NO_USER)}
        WHEN 'invalid_json' THEN {sql_literal(SAVE_INVALID_JSON)}
        WHEN 'not_object' THEN format_string({sql_literal(SAVE_NOT_OBJECT)}, {type_name})
        WHEN 'saved' THEN format_string({sql_literal(SAVE_DONE)}, memory_key) END"""
    return (
        with_parsed_json(saves, "value_json", "_parsed")
        .selectExpr("*", f"{namespace_sql('user_id', rewrite_dots)} AS namespace")
        .selectExpr("* EXCEPT (_parsed)", f"{status} AS status")
        .selectExpr("*", f"{message} AS message")
    )


def extract_logged_saves(calls: DataFrame, rewrite_dots: bool = True) -> DataFrame:
    """Extract and validate the saves in a memory call log. Duplicate rows are retained."""
    saves = calls.filter("call_type = 'save'").selectExpr(
        "seq",
        "called_at AS updated_at",
        "user_id",
        "memory_key",
        "memory_data_json AS value_json",
    )
    return validate_saves(spread(saves), rewrite_dots)


def extract_logged_searches(calls: DataFrame, rewrite_dots: bool = True) -> DataFrame:
    """Extract the distinct searches in a call log as ``query_id`` (the call's seq), ``namespace`` and ``query``."""
    namespace = namespace_sql("user_id", rewrite_dots)
    return (
        calls.filter("call_type = 'search'")
        .selectExpr(
            "seq AS query_id",
            f"{namespace} AS namespace",
            "nvl(query_text, '') AS query",
        )
        .distinct()
    )


def get_latest_memories(saves: DataFrame, order_column: str = "seq") -> DataFrame:
    """Return the latest accepted save per namespace and key, by ``order_column``. Expects validated saves."""
    return (
        saves.filter("status = 'saved'")
        .groupBy("namespace", "memory_key")
        .agg(
            expr(
                f"max_by(struct(value_json, updated_at, {order_column}), {order_column}) AS latest"
            )
        )
        .selectExpr("namespace", "memory_key", "latest.*")
    )


def get_recently_updated(memories: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` most recently updated memories across all users, with their rank in ``place``."""
    most_recent = memories.orderBy(desc("updated_at"), "namespace", "memory_key").limit(
        n
    )
    return most_recent.selectExpr(
        "row_number() OVER (ORDER BY updated_at DESC, namespace, memory_key) AS place",
        "*",
    )


def search_memories(
    searches: DataFrame,
    memories: DataFrame,
    embedder: Embedder = DEFAULT_EMBEDDER,
    k: int = MEMORIES_PER_SEARCH,
) -> DataFrame:
    """Return the ``k`` most similar memories for each search, within that search's namespace.

    Searches have ``query_id``, ``namespace`` and ``query``. Memories without a ``vector`` column are embedded first.
    """
    if "vector" not in memories.columns:
        memories = materialize_if_large(memories).withColumn(
            "vector", embedder.embed(expr(MEMORY_TEXT))
        )
    queries = searches.filter("namespace IS NOT NULL").withColumn(
        "vector", embedder.embed("query")
    )
    return nearest_in_cells(
        queries.selectExpr("namespace AS cell", "query_id", "vector"),
        memories.selectExpr(
            "namespace AS cell", "memory_key AS id", "value_json", "vector"
        ),
        k,
    ).withColumnRenamed("id", "memory_key")


def with_hit_lines(searches: DataFrame, hits: DataFrame, line_expr: str) -> DataFrame:
    """Add ``n_hits`` and ``lines`` (the SQL ``line_expr`` per hit, in rank order). Both are null without hits."""
    hit_lines = hits.groupBy("query_id").agg(
        expr("int(count(*)) AS n_hits"),
        expr(ordered_string_agg(line_expr, "hit_rank", "\n")).alias("lines"),
    )
    return searches.join(hit_lines, "query_id", "left")


def with_recall_reply(searches: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``n_hits`` and ``reply``, the text that the recall tool returns to the model for each search."""
    reply = f"""CASE
        WHEN namespace IS NULL THEN {sql_literal(RECALL_NO_USER)}
        WHEN lines IS NULL THEN {sql_literal(RECALL_NOTHING)}
        ELSE format_string({sql_literal(RECALL_FOUND)}, n_hits, lines) END"""
    results = with_hit_lines(
        searches,
        hits,
        f"format_string({sql_literal(RECALL_LINE)}, memory_key, value_json)",
    )
    return results.selectExpr(
        "* EXCEPT (n_hits, lines)", "nvl(n_hits, 0) AS n_hits", f"{reply} AS reply"
    )


def find_namespace_collisions(saves: DataFrame) -> DataFrame:
    """Find namespaces shared by multiple users because of the dot rewrite, and count cross-user overwrites."""
    accepted = saves.filter("status = 'saved'").selectExpr(
        "namespace", "memory_key", "seq", "user_id"
    )
    accepted = materialize(accepted.distinct())
    shared_namespaces = (
        accepted.groupBy("namespace")
        .agg(expr("sort_array(collect_set(user_id)) AS users"))
        .filter("size(users) > 1")
        .selectExpr(
            "namespace",
            "bigint(size(users)) AS n_users",
            "array_join(users, ',') AS user_ids",
        )
    )
    key_groups = OrderedGroups(["namespace", "memory_key"], ["seq"], like=accepted)
    colliding_saves = lookup(accepted, shared_namespaces, "namespace", "inner")
    return (
        key_groups.scan(colliding_saves, last_writer=lag_value("user_id"))
        .groupBy("namespace", "n_users", "user_ids", "memory_key")
        .agg(expr("count_if(last_writer <> user_id) AS overwrites"))
        .groupBy("namespace", "n_users", "user_ids")
        .agg(
            expr("count(*) AS n_keys"),
            expr("count_if(overwrites > 0) AS n_shared_keys"),
            expr("sum(overwrites) AS n_overwrites"),
        )
    )


class MemoryStore:
    """Stores memories and their embeddings under ``path``.

    Writes come from a call log, ordered by ``seq``, and from jobs that run tool calls, each ordered by its own
    logical clock, ``turn``. Each memory tracks a high-water mark per writer, so replays are idempotent and a late
    write never overwrites a newer one from the same writer. Across writers, the last one to run wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = DEFAULT_EMBEDDER,
        rewrite_dots: bool = True,
    ):
        self.embedder = embedder
        self.rewrite_dots = rewrite_dots
        self._table = UpsertTable(
            spark,
            f"{path}/memories",
            f"""namespace STRING, memory_key STRING, value_json STRING, updated_at TIMESTAMP, seq BIGINT,
                writer STRING, turns MAP<STRING, ARRAY<BIGINT>>, embedder STRING, vector {VECTOR}""",
            ["namespace", "memory_key"],
        )
        self._rejects = UpsertTable(
            spark,
            f"{path}/rejects",
            "seq BIGINT, user_id STRING, memory_key STRING, value_json STRING, status STRING, message STRING",
            ["seq"],
        )
        if self.exists():
            require_same_embedder(self.memories(), embedder)

    def exists(self) -> bool:
        return self._table.exists()

    def memories(self) -> DataFrame:
        return self._table.read()

    def rejects(self) -> DataFrame:
        """Return the logged saves that failed validation, with their ``status`` and ``message``."""
        return self._rejects.read()

    def merge_log(self, calls: DataFrame) -> MemoryStore:
        """Upsert the valid saves from a memory call log, and write the invalid ones to the rejects table."""
        saves = extract_logged_saves(calls, self.rewrite_dots)
        latest = get_latest_memories(saves, "seq").selectExpr(
            "* EXCEPT (seq)", "array(seq) AS turn"
        )
        run_concurrently(
            calls.sparkSession,
            lambda: self._rejects.upsert(saves.filter("status <> 'saved'").distinct()),
            lambda: self._merge(latest, _LOG, MEMORY_TEXT),
        )
        return self

    def put(
        self, saves: DataFrame, writer: str = "tools", text: str = MEMORY_TEXT
    ) -> None:
        """Upsert a writer's validated saves in ``turn`` order. ``text`` is the SQL expression to embed."""
        self._merge(get_latest_memories(saves, "turn"), writer, text)

    def search(self, searches: DataFrame, k: int = MEMORIES_PER_SEARCH) -> DataFrame:
        """Run :func:`search_memories` on the stored memories, filtered to the searched namespaces."""
        return search_memories(
            searches,
            skew_safe_semi_join(self.memories(), searches, "namespace"),
            self.embedder,
            k,
        )

    def move_to(self, embedder: Embedder, text: str = MEMORY_TEXT) -> MemoryStore:
        """Re-embed all memories with a new embedder. The old vectors stay readable until the rewrite completes."""
        self._table.replace(_with_embeddings(self.memories(), embedder, text))
        self.embedder = embedder
        return self

    def _merge(self, latest: DataFrame, writer: str, text: str) -> None:
        stored_turns = self._table.matching(latest).selectExpr(
            *self._table.keys, "turns AS stored"
        )
        turns = "map_concat(map_filter(nvl(stored, map()), (name, _) -> name <> writer), map(writer, turn)) AS turns"
        updates = (
            latest.withColumn("writer", lit(writer))
            .join(stored_turns, self._table.keys, "left")
            .filter("nvl(turn > stored[writer], true)")
            .selectExpr("*", turns, f"turns['{_LOG}'][0] AS seq")
        )
        self._table.upsert(_with_embeddings(updates, self.embedder, text))


def _with_embeddings(memories: DataFrame, embedder: Embedder, text: str) -> DataFrame:
    return memories.withColumns(
        {"embedder": lit(embedder.label), "vector": embedder.embed(expr(text))}
    )
