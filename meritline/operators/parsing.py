"""Validate raw dump lines and parse them into typed columns.

``validate_lines`` sets each line's ``verdict`` to accepted, ignored, or a rejection reason.
Lines are validated independently, so a malformed line never affects the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.codes import UNTYPED_VOTE
from meritline.functions.text import BLANK, split_tags, to_day, to_integer, trim_blanks
from meritline.functions.xml import extract_xml_values


@dataclass(frozen=True)
class XmlField:
    """Mapping from an XML attribute to a typed column."""

    column: str
    attribute: str
    data_type: str
    required: bool = False
    default: int | None = None
    # Fallback attribute name, used when the primary attribute is absent.
    other_spelling: str | None = None
    # If true, an unparsable value becomes null and the line is not rejected.
    lenient: bool = False

    @property
    def spellings(self) -> list[str]:
        return [name for name in (self.attribute, self.other_spelling) if name]


# Attributes to load from each of the forum's XML dumps.
XML_FIELDS = {
    "posts": (
        XmlField("post_id", "Id", "bigint", required=True),
        XmlField("post_type", "PostTypeId", "int", required=True),
        XmlField("user_id", "OwnerUserId", "bigint"),
        XmlField("created_on", "CreationDate", "date", required=True),
        XmlField("parent_id", "ParentId", "bigint"),
        XmlField("accepted_answer_id", "AcceptedAnswerId", "bigint"),
        XmlField("tags_raw", "Tags", "string"),
        XmlField("score", "Score", "bigint", default=0),
        XmlField("view_count", "ViewCount", "bigint", default=0),
        XmlField("answer_count", "AnswerCount", "bigint", default=0),
        XmlField("comment_count", "CommentCount", "bigint", default=0),
        XmlField("favorite_count", "FavoriteCount", "bigint", default=0),
    ),
    "votes": (
        XmlField("vote_id", "Id", "bigint", lenient=True),
        XmlField("post_id", "PostId", "bigint", required=True),
        XmlField("vote_type", "VoteTypeId", "int", default=UNTYPED_VOTE),
        XmlField("created_on", "CreationDate", "date", required=True),
    ),
    "users": (
        XmlField("user_id", "Id", "bigint", required=True),
        XmlField("reputation", "Reputation", "bigint", default=0),
        XmlField("display_name", "DisplayName", "string"),
        XmlField("user_location", "Location", "string", other_spelling="location"),
        XmlField("age", "Age", "int"),
        XmlField("email_hash", "EmailHash", "string"),
    ),
}
# All attributes of each dump, in the order the forum writes them. Only affects performance.
EXPECTED_ATTRIBUTE_ORDER = {
    "posts": (
        "Id PostTypeId AcceptedAnswerId ParentId CreationDate Score ViewCount Body OwnerUserId"
        " OwnerDisplayName LastEditorUserId LastEditorDisplayName LastEditDate LastActivityDate"
        " Title Tags AnswerCount CommentCount FavoriteCount ClosedDate CommunityOwnedDate"
    ).split(),
    "votes": "Id PostId VoteTypeId UserId CreationDate BountyAmount".split(),
    "users": (
        "Id Reputation CreationDate DisplayName LastAccessDate Location location Views UpVotes"
        " DownVotes EmailHash Age AccountId AboutMe"
    ).split(),
}
POST_TEXT_FIELDS = (
    XmlField("title", "Title", "string"),
    XmlField("body", "Body", "string"),
)

# Matches non-data lines: blank lines, the XML prolog and the root tags.
_WRAPPER_LINE_PATTERN = rf"\A{BLANK}*+\x{{FEFF}}?{BLANK}*+(?:<\?xml|(?:</?(?:posts|votes|users)>)?{BLANK}*+\z)"


def validate_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse each line into the typed columns for the dump ``kind`` and add a ``verdict``."""
    if kind == "committers":
        return _validate_committer_lines(lines)
    return _validate_xml_lines(lines, kind)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows for accepted lines, keeping the source file and line number."""
    return validated_df.filter("verdict = 'accepted'").drop("line_text", "verdict")


def get_rejected_rows(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the data lines that failed validation, with the rejection reason."""
    return validated_df.filter("verdict NOT IN ('accepted', 'ignored')").selectExpr(
        f"'{kind}' AS kind", "file_name", "line_no", "line_text", "verdict AS reason"
    )


def with_tags(posts: DataFrame) -> DataFrame:
    """Add a ``tags`` array column parsed from ``tags_raw``."""
    return posts.withColumn("tags", split_tags("tags_raw"))


def ingest_posts(lines: DataFrame, with_text: bool = False) -> DataFrame:
    """Return one typed row per valid post line; ``with_text`` adds the full title and body."""
    validated_df = _validate_xml_lines(
        lines, "posts", POST_TEXT_FIELDS if with_text else ()
    )
    return with_tags(get_accepted_rows(validated_df))


def ingest_votes(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid vote line, regardless of vote type."""
    return get_accepted_rows(validate_lines(lines, "votes"))


def ingest_users(lines: DataFrame) -> DataFrame:
    """Return one typed row per valid user line."""
    return get_accepted_rows(validate_lines(lines, "users"))


def ingest_committers(lines: DataFrame) -> DataFrame:
    """Return ``committer_id``, ``full_name`` and ``projects`` for each valid committer line."""
    return get_accepted_rows(validate_lines(lines, "committers"))


def _validate_xml_lines(
    lines: DataFrame, kind: str, extra_fields: Sequence[XmlField] = ()
) -> DataFrame:
    fields = (*XML_FIELDS[kind], *extra_fields)
    attributes = [name for field in fields for name in field.spellings]
    raw_sql = {
        field: f"coalesce({', '.join(f'texts[{attributes.index(name)}]' for name in field.spellings)})"
        for field in fields
    }

    def cast_failed_sql(*data_types: str) -> str:
        strict_fields = [
            f for f in fields if f.data_type in data_types and not f.lenient
        ]
        conditions = [
            f"({f.column} IS NULL AND {raw_sql[f]} IS NOT NULL)" for f in strict_fields
        ]
        return " OR ".join(conditions) or "false"

    missing_required = " OR ".join(
        f"coalesce({raw_sql[f]}, '') = ''" for f in fields if f.required
    )
    verdict = F.expr(f"""
        CASE WHEN texts IS NULL THEN {_ignored_or_rejected_sql("malformed")}
             WHEN {missing_required} THEN 'missing_field'
             WHEN {cast_failed_sql("int", "bigint")} THEN 'bad_number'
             WHEN {cast_failed_sql("date")} THEN 'bad_date'
             ELSE 'accepted' END""")
    raw_values = extract_xml_values(
        "line_text", attributes, EXPECTED_ATTRIBUTE_ORDER[kind]
    )
    typed_df = _with_column_computed_once(lines, "texts", raw_values).withColumns(
        {field.column: _cast_field(field, raw_sql[field]) for field in fields}
    )
    return _with_column_computed_once(typed_df, "verdict", verdict).drop("texts")


def _cast_field(field: XmlField, raw_sql: str) -> Column:
    value = F.expr(
        raw_sql if field.default is None else f"coalesce({raw_sql}, '{field.default}')"
    )
    if field.data_type == "string":
        return value
    return (
        to_day(value)
        if field.data_type == "date"
        else to_integer(value, field.data_type)
    )


def _validate_committer_lines(lines: DataFrame) -> DataFrame:
    """Validate ``id <TAB> name <TAB> project,project`` lines; repeated tabs are one delimiter."""
    split_df = lines.withColumn(
        "fields", F.expr(r"array_remove(split(line_text, '\t'), '')")
    )
    projects = F.transform(
        F.expr("split(get(fields, 2), ',')"), lambda name: trim_blanks(name)
    )
    typed_df = split_df.withColumns(
        {
            "committer_id": trim_blanks(F.expr("get(fields, 0)")),
            "full_name": F.expr("get(fields, 1)"),
            "projects": F.array_remove(projects, ""),
        }
    )
    verdict = F.expr(
        f"if(committer_id <> '' AND size(projects) > 0, 'accepted', {_ignored_or_rejected_sql('missing_field')})"
    )
    return _with_column_computed_once(typed_df, "verdict", verdict).drop("fields")


def _ignored_or_rejected_sql(reason: str) -> str:
    return f"if(line_text RLIKE r'{_WRAPPER_LINE_PATTERN}', 'ignored', '{reason}')"


def _with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so Catalyst cannot inline it into later filters."""
    return rows.withColumn(name, value).withColumn(
        name, F.expr(f"explode(array({name}))")
    )
