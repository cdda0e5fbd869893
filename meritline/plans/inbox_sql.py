"""DuckDB SQL for the inbox reports. Assumes self-closing XML rows with double-quoted values."""

from meritline.functions.text_sql import split_tags, to_day, to_integer, trim_blanks

_ATTRIBUTE_VALUE_PATTERN = (
    r'(?:[^"<&]|&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)*'
)
_ATTRIBUTE_PATTERN = r'(\w+)="([^"]*)"'
_UNESCAPED = """
    coalesce(array_to_string(list_transform(
        regexp_extract_all(replace(raw, chr(9), ' '), '&[^;]+;|[^&]+'),
        lambda piece: CASE
            WHEN piece LIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
            WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
            WHEN piece = '&lt;' THEN '<'
            WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"'
            WHEN piece = '&apos;' THEN ''''
            WHEN piece = '&amp;' THEN '&'
            ELSE piece END), ''), '')"""


def _parse_elements_sql(table: str) -> str:
    """Build a query that parses each line into an attribute map ``a``, null if malformed."""
    return rf"""
    SELECT *, CASE WHEN regexp_full_match(line_text, '\s*<row(?:\s+\w+="{_ATTRIBUTE_VALUE_PATTERN}")*\s*/>\s*')
                        AND len(names) = len(list_distinct(names))
                   THEN map(names, list_transform(texts, lambda raw: {_UNESCAPED})) END AS a
    FROM (SELECT *, regexp_extract_all(line_text, '{_ATTRIBUTE_PATTERN}', 1) AS names,
                    regexp_extract_all(line_text, '{_ATTRIBUTE_PATTERN}', 2) AS texts
          FROM {table})"""


def _integer_attribute_sql(name: str, data_type: str = "BIGINT") -> str:
    return to_integer(f"a['{name}']", data_type)


_CREATED_ON = to_day("a['CreationDate']")


def _validate_lines_sql(table: str, required: str, bigints: str, ints: str) -> str:
    """Build a query that adds a rejection ``reason`` to each line, null if the line is valid."""
    has_missing_field = " OR ".join(
        f"coalesce(a['{name}'], '') = ''" for name in required.split()
    )
    field_types = dict.fromkeys(bigints.split(), "BIGINT") | dict.fromkeys(
        ints.split(), "INTEGER"
    )
    has_invalid_number = " OR ".join(
        f"(a['{name}'] IS NOT NULL AND {_integer_attribute_sql(name, data_type)} IS NULL)"
        for name, data_type in field_types.items()
    )
    return f"""
    SELECT *, CASE WHEN a IS NULL THEN 'malformed'
                   WHEN {has_missing_field} THEN 'missing_field'
                   WHEN {has_invalid_number} THEN 'bad_number'
                   WHEN {"CreationDate" in required} AND {_CREATED_ON} IS NULL THEN 'bad_date'
              END AS reason
    FROM ({_parse_elements_sql(table)})"""


_POST_LINES = _validate_lines_sql(
    "post_lines",
    required="Id PostTypeId CreationDate",
    bigints="Id OwnerUserId ParentId AcceptedAnswerId Score ViewCount AnswerCount CommentCount"
    " FavoriteCount",
    ints="PostTypeId",
)
_VOTE_LINES = _validate_lines_sql(
    "vote_lines", "PostId CreationDate", bigints="PostId", ints="VoteTypeId"
)
_USER_LINES = _validate_lines_sql(
    "user_lines", "Id", bigints="Id Reputation", ints="Age"
)
_COMMITTER_LINES = f"""
    SELECT *, {trim_blanks("fields[1]")} AS committer_id, fields[2] AS full_name,
           list_filter(list_transform(string_split(fields[3], ','), lambda p: {trim_blanks("p")}),
                       lambda p: p <> '') AS projects,
           CASE WHEN committer_id <> '' AND len(projects) > 0 THEN NULL
                ELSE 'missing_field' END AS reason
    FROM (SELECT *, list_filter(string_split(line_text, chr(9)), lambda f: f <> '') AS fields
          FROM committer_lines)"""

DUMPED_POSTS = f"""
    SELECT file_mtime, file_name, line_no,
           {_integer_attribute_sql("Id")} AS post_id,
           {_integer_attribute_sql("PostTypeId", "INTEGER")} AS post_type,
           {_integer_attribute_sql("OwnerUserId")} AS user_id,
           {_CREATED_ON} AS created_on,
           {_integer_attribute_sql("ParentId")} AS parent_id,
           {_integer_attribute_sql("AcceptedAnswerId")} AS accepted_answer_id,
           a['Tags'] AS tags_raw,
           {split_tags("a['Tags']")} AS tags,
           coalesce({_integer_attribute_sql("Score")}, 0) AS score,
           coalesce({_integer_attribute_sql("ViewCount")}, 0) AS view_count,
           coalesce({_integer_attribute_sql("AnswerCount")}, 0) AS answer_count,
           coalesce({_integer_attribute_sql("CommentCount")}, 0) AS comment_count,
           coalesce({_integer_attribute_sql("FavoriteCount")}, 0) AS favorite_count
    FROM ({_POST_LINES}) WHERE reason IS NULL"""

DUMPED_USERS = f"""
    SELECT file_mtime, file_name, line_no,
           {_integer_attribute_sql("Id")} AS user_id,
           coalesce({_integer_attribute_sql("Reputation")}, 0) AS reputation,
           a['DisplayName'] AS display_name,
           coalesce(a['Location'], a['location']) AS user_location,
           {_integer_attribute_sql("Age", "INTEGER")} AS age,
           a['EmailHash'] AS email_hash
    FROM ({_USER_LINES}) WHERE reason IS NULL"""

DUMPED_COMMITTERS = f"SELECT * FROM ({_COMMITTER_LINES}) WHERE reason IS NULL"

PARSE_POST_LINES = f"SELECT * EXCLUDE (file_mtime) FROM ({DUMPED_POSTS})"

PARSE_VOTE_LINES = f"""
    SELECT file_name, line_no,
           {_integer_attribute_sql("Id")} AS vote_id,
           {_integer_attribute_sql("PostId")} AS post_id,
           coalesce({_integer_attribute_sql("VoteTypeId", "INTEGER")}, -1) AS vote_type,
           {_CREATED_ON} AS created_on
    FROM ({_VOTE_LINES}) WHERE reason IS NULL"""

INGEST_USERS = f"SELECT * EXCLUDE (file_mtime) FROM ({DUMPED_USERS})"

INGEST_COMMITTERS = f"""
    SELECT file_name, line_no, committer_id, unnest(projects) AS project
    FROM ({DUMPED_COMMITTERS})"""

REJECTED_DUMP_LINES = rf"""
    SELECT kind, file_name, line_no, line_text, reason
    FROM (SELECT 'posts' AS kind, * FROM ({_POST_LINES})
          UNION ALL BY NAME SELECT 'votes' AS kind, * FROM ({_VOTE_LINES})
          UNION ALL BY NAME SELECT 'users' AS kind, * FROM ({_USER_LINES})
          UNION ALL BY NAME SELECT 'committers' AS kind, * FROM ({_COMMITTER_LINES}))
    WHERE reason IS NOT NULL
      AND NOT regexp_full_match({trim_blanks("ltrim(line_text, chr(65279))")},
                                '|<\?xml.*|</?(posts|votes|users)>')"""

DUMP_FILE_MANIFEST = f"""
    SELECT kind, file_name, max(l.file_mtime) AS file_mtime,
           row_number() OVER (PARTITION BY kind ORDER BY max(l.file_mtime), file_name) AS pos,
           count(*) AS n_lines,
           sum(strlen(line_text) + 1)::BIGINT AS n_bytes,
           count(*) FILTER (starts_with({trim_blanks("line_text")}, '<row')) AS n_row_lines
    FROM (SELECT 'posts' AS kind, * FROM post_lines
          UNION ALL SELECT 'votes', * FROM vote_lines
          UNION ALL SELECT 'users', * FROM user_lines
          UNION ALL SELECT 'committers', * FROM committer_lines) l
    GROUP BY kind, file_name"""

DUMP_ATTRIBUTE_CENSUS = f"""
    WITH considered AS (
        SELECT kind, a, count(*) OVER (PARTITION BY kind) AS n_lines
        FROM (SELECT 'posts' AS kind, a FROM ({_parse_elements_sql("post_lines")})
              UNION ALL SELECT 'votes', a FROM ({_parse_elements_sql("vote_lines")})
              UNION ALL SELECT 'users', a FROM ({_parse_elements_sql("user_lines")}))
        WHERE a IS NOT NULL)
    SELECT kind, attribute_name, count(*) AS n_rows, count(*) / n_lines * 100 AS pct,
           count(*) FILTER (text = '') AS n_empty,
           count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS n_integer,
           max(length(text)) AS max_length
    FROM (SELECT kind, n_lines, unnest(map_keys(a)) AS attribute_name, unnest(map_values(a)) AS text
          FROM considered)
    GROUP BY kind, attribute_name, n_lines"""
