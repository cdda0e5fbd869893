"""Step-by-step DuckDB SQL equivalents of the text functions."""


def trim_blanks(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def to_integer(text: str, data_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({text} AS {data_type}) END"


def to_day(text: str) -> str:
    date_part = f"split_part({text}, 'T', 1)"
    is_iso_date = rf"regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') AND {date_part} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST({date_part} AS DATE) END"


def split_tags(text: str) -> str:
    stripped_tag = (
        f"regexp_replace(regexp_replace({trim_blanks('piece')}, '^<', ''), '>$', '')"
    )
    tags = f"list_transform(string_split({text}, '><'), lambda piece: {stripped_tag})"
    return f"coalesce(list_filter({tags}, lambda tag: tag <> ''), [])"


def strip_non_ascii(text: str) -> str:
    return rf"regexp_replace({text}, '[^\x00-\x7F]', '', 'g')"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def normalize_letters(text: str) -> str:
    return f"lower(regexp_replace({text}, '[^A-Za-z]', '', 'g'))"
