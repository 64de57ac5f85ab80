"""DuckDB SQL common table expressions (CTEs) shared by the queries' ``_SQL`` constants."""

from linkloom.sources.tables import WIKI_LINK_PREDICATE, WIKI_REDIRECT_PREDICATE

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
NON_WHITESPACE_PATTERN = r"[^ \t\n\x0B\f\r]"
TRIPLE_PATTERN = (
    f"<([^>]+)>{WHITESPACE_PATTERN}+<([^>]+)>{WHITESPACE_PATTERN}+<([^>]+)>"
)
RANK_DESC_ORDER = "round(rank, 9) DESC, node"


def md5_mod(key: str, modulus: int) -> str:
    """Return a SQL expression for the 128-bit MD5 hash of ``key`` modulo ``modulus``."""
    high, low = (
        f"('0x' || substr(md5({key}), {offset}, 16))::UBIGINT::UHUGEINT"
        for offset in (1, 17)
    )
    return f"((({high} << 64::UHUGEINT) + {low}) % {modulus}::UHUGEINT)::INTEGER"


def build_dump_graph_ctes(
    lines_table: str = "dump_lines", anchored: bool = False
) -> str:
    """Build the CTEs ``triples`` (all lines), ``links`` (valid link triples) and ``edges``."""
    pattern = f"^{TRIPLE_PATTERN}" if anchored else TRIPLE_PATTERN
    return f"""
triples AS (
    SELECT *, regexp_extract(value, '{pattern}', 1) AS src_full,
           regexp_extract(value, '{pattern}', 2) AS pred_full,
           regexp_extract(value, '{pattern}', 3) AS dst_full,
           regexp_extract(src_full, '[^/]*$') AS src, regexp_extract(dst_full, '[^/]*$') AS dst
    FROM {lines_table}),
links AS (SELECT * FROM triples WHERE pred_full = '{WIKI_LINK_PREDICATE}' AND src <> '' AND dst <> ''),
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM links)"""


def build_degrees_cte(edges_table: str = "edges", name: str = "degrees") -> str:
    """Build the CTE ``name`` with columns ``node, in_degree, out_degree``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT node, count(*) FILTER (NOT is_source) AS in_degree,
           count(*) FILTER (is_source) AS out_degree
    FROM (SELECT src AS node, true AS is_source FROM {edges_table}
          UNION ALL SELECT dst, false FROM {edges_table})
    GROUP BY node)"""


def build_pagerank_ctes(
    edges_table: str = "edges",
    name: str = "ranks",
    iterations: int = 10,
    start: str = "1.0",
    update: str = "0.15 + 0.85 * mass",
    weight: str = "1",
    graph: str = "0",
) -> str:
    """Build the CTEs ``NAME_0`` to ``NAME_N`` and the final ``name``, each ``graph, node, rank``.

    ``graph`` and ``weight`` are expressions over the edges. ``start`` and ``update`` may reference
    the node alias ``n``; ``update`` may also use the incoming ``mass`` and the previous iteration's
    table, ``{previous}``.
    """
    ctes = [f"""
{name}_shares AS MATERIALIZED (
    SELECT {graph} AS graph, src, dst,
           {weight}::DOUBLE / sum({weight}) OVER (PARTITION BY {graph}::VARCHAR, src) AS share
    FROM {edges_table}),
{name}_0 AS MATERIALIZED (
    SELECT graph, node, ({start})::DOUBLE AS rank
    FROM (SELECT graph, src AS node FROM {name}_shares
          UNION SELECT graph, dst FROM {name}_shares) n)"""]
    for iteration in range(1, iterations + 1):
        previous = f"{name}_{iteration - 1}"
        ctes.append(f"""
{name}_{iteration} AS MATERIALIZED (
    SELECT graph, node, ({update.format(previous=previous)})::DOUBLE AS rank
    FROM (SELECT graph, node, coalesce(mass, 0) AS mass FROM {name}_0 LEFT JOIN (
              SELECT s.graph, dst AS node, sum(rank * share) AS mass
              FROM {name}_shares s JOIN {previous} r ON s.graph = r.graph AND src = r.node
              GROUP BY ALL) USING (graph, node)) n)""")
    return ",".join([*ctes, f"\n{name} AS (SELECT * FROM {name}_{iterations})"])


def build_top_ranks_query(k: int, ranks_table: str = "ranks") -> str:
    """Build a query selecting ``position, node, rank`` for the top ``k`` nodes."""
    return f"""
SELECT (row_number() OVER (ORDER BY {RANK_DESC_ORDER}))::INTEGER AS position, node, rank
FROM {ranks_table} QUALIFY position <= {k}"""


def box_stats(values_table: str) -> str:
    """Build a query computing box plot statistics from a table of ``config, value``."""
    return f"""
SELECT config, count(*) AS n, avg(value) AS mean, q1, median, q3,
       least(q1, min(value) FILTER (NOT outlier)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT outlier)) AS whisker_high,
       count(*) FILTER (outlier) AS outliers
FROM (SELECT *, greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier
      FROM {values_table} JOIN (
          SELECT config, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                 quantile_cont(value, 0.75) AS q3
          FROM {values_table} GROUP BY config) USING (config)
      WHERE value IS NOT NULL)
GROUP BY config, q1, median, q3"""


def _json_field(name: str, sql_type: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    extract_op = "->" if "ARRAY" in json_types else "->>"
    value = f"try_cast(body {extract_op} '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(body, '{name}') IN ({allowed_types}) THEN {value} END AS {name}"


_INTEGER_TYPES = ("BIGINT", "UBIGINT")
_COUNT_FIELDS = "num_nodes num_links total_lines parsed_lines wikilink_lines nodes_with_outlinks".split()
_RUN_FIELDS = ", ".join(
    [
        _json_field("input_path", "VARCHAR", "VARCHAR"),
        _json_field("output_path", "VARCHAR", "VARCHAR"),
        _json_field("num_iterations", "INTEGER", *_INTEGER_TYPES),
        *(_json_field(name, "BIGINT", *_INTEGER_TYPES) for name in _COUNT_FIELDS),
        _json_field("total_time_seconds", "DOUBLE", "DOUBLE", *_INTEGER_TYPES),
        _json_field("avg_iteration_time_seconds", "DOUBLE", "DOUBLE", *_INTEGER_TYPES),
        _json_field("iteration_times", "DOUBLE[]", "ARRAY"),
        _json_field("top_10", "STRUCT(node VARCHAR, rank DOUBLE)[]", "ARRAY"),
    ]
)
_GRAPH_SIZE_FIELDS = ", ".join(
    _json_field(name, "DOUBLE", "DOUBLE", *_INTEGER_TYPES) for name in _COUNT_FIELDS[:2]
)

CONFIG_EXPR = r"regexp_replace(regexp_extract(path, '[^/]*$'), '[0-9]?\.[^.]*$', '')"
WARM_START_EXPR = "coalesce((SELECT rank FROM stored_ranks s WHERE s.node = n.node AND isfinite(rank)), 1)"

LINK_EDGES_CTE = """
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM link_pairs WHERE src <> '' AND dst <> '')"""

NEIGHBOURS_CTE = """
neighbours AS MATERIALIZED (
    SELECT src AS a, dst AS b FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst),
neighbour_counts AS MATERIALIZED (
    SELECT node, count(b) AS degree
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
    LEFT JOIN neighbours ON a = node GROUP BY node)"""

RECORDS_CTE = f"""
records AS MATERIALIZED (
    SELECT *, {md5_mod("subject", 100)} AS bucket, {md5_mod("subject", 10)} AS shard
    FROM (SELECT file, pos, value,
                 last_value(CASE WHEN starts_with(value, '<') THEN
                            trim(regexp_extract(value, '^{NON_WHITESPACE_PATTERN}+'), '<>') END
                            IGNORE NULLS) OVER so_far AS subject,
                 max(pos) FILTER (starts_with(value, '<')) OVER so_far AS record_pos
          FROM dump_lines
          WHERE NOT starts_with(value, '#') AND regexp_matches(value, '{NON_WHITESPACE_PATTERN}')
          WINDOW so_far AS (PARTITION BY file ORDER BY pos))
    WHERE subject <> '')"""

REDIRECTS_CTE = f"""
aliases AS MATERIALIZED (
    SELECT src AS alias, min(dst) AS next FROM triples
    WHERE pred_full = '{WIKI_REDIRECT_PREDICATE}' AND src <> '' AND dst <> '' GROUP BY src),
chains AS (
    SELECT alias, next AS target, 1 AS hops FROM aliases
    WHERE next NOT IN (SELECT alias FROM aliases)
    UNION ALL SELECT a.alias, target, hops + 1 FROM aliases a JOIN chains c ON a.next = c.alias)"""

RUNS_CTE = f"""
run_texts AS MATERIALIZED (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(content) THEN content END::JSON AS body
                   FROM run_files WHERE ends_with(path, '.json'))
    WHERE json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0),
runs AS MATERIALIZED (SELECT path, {CONFIG_EXPR} AS config, {_RUN_FIELDS} FROM run_texts),
measured_runs AS (
    SELECT runs.* EXCLUDE (num_nodes, num_links), {_GRAPH_SIZE_FIELDS}
    FROM runs JOIN run_texts USING (path))"""

RUN_SUMMARY_CTE = """
summary AS (
    SELECT config, count(*) AS runs,
           avg(num_nodes) AS nodes_mean, stddev_pop(num_nodes) AS nodes_std,
           avg(num_links) AS links_mean, stddev_pop(num_links) AS links_std,
           avg(total_time_seconds) AS total_mean, stddev_pop(total_time_seconds) AS total_std,
           avg(avg_iteration_time_seconds) AS iteration_mean,
           stddev_pop(avg_iteration_time_seconds) AS iteration_std,
           min(total_time_seconds) AS total_min, max(total_time_seconds) AS total_max
    FROM measured_runs GROUP BY config)"""

RANK_ROWS_CTE = rf"""
csv_lines AS MATERIALIZED (
    SELECT path, pos,
           [CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(f AS DOUBLE)) THEN f::DOUBLE END
            FOR f IN fields] AS numbers
    FROM rank_lines WHERE ends_with(path, '.csv')),
csv_files AS (
    SELECT path, pos AS first_pos, len(fields) AS width,
           CASE WHEN list_has_all(fields, ['node', 'rank']) THEN 'header'
                WHEN width = 2 AND numbers[2] IS NOT NULL THEN 'headerless'
                ELSE 'rejected' END AS layout,
           if(layout = 'header', list_position(fields, 'node'), 1) AS node_at,
           if(layout = 'header', list_position(fields, 'rank'), 2) AS rank_at
    FROM csv_lines QUALIFY pos = min(pos) OVER (PARTITION BY path)),
judged_lines AS (
    SELECT *, fields[node_at] AS node, numbers[rank_at] AS rank,
           layout <> 'rejected' AND len(fields) = width AND node <> '' AND rank IS NOT NULL AS good
    FROM csv_lines JOIN csv_files USING (path)),
rank_rows AS MATERIALIZED (
    SELECT path, pos, {CONFIG_EXPR} AS config, node, rank FROM judged_lines WHERE good)"""

CHANGES_CTE = """
changes AS MATERIALIZED (
    SELECT DISTINCT change_id, op, src, dst, make_timestamp(epoch_us(changed_at)) AS changed_at,
                    make_timestamp(epoch_us(logged_at)) AS logged_at
    FROM link_changes WHERE op IN ('add', 'remove') AND src <> '' AND dst <> ''),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number()
        OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

EDITED_EDGES_CTE = """
edited_edges AS MATERIALIZED (
    SELECT src, dst, change_id FROM edges FULL JOIN last_changes USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove')"""
