"""DuckDB SQL fragments shared by the expected-result statements of the jobs.

The statements restate each job's result in plain SQL over the
same tables (registered as views under their table names).  Tests run them
in DuckDB and compare with the Spark jobs.  They are written for clarity,
not speed: range lookups use `BETWEEN` joins and de-duplication a window.
"""

from __future__ import annotations

from clickflow.schema import EVENT_FIELDS

# Signed ASCII digits, tested against the whole field.
INTEGER_TEXT = "[+-]?[0-9]+"
# Dotted quad with 1-3 ASCII digits per part.
DOTTED_QUAD = r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})"


def split_expr(column: str) -> str:
    """Trailing tabs dropped, then split on tab."""
    return rf"string_split(regexp_replace({column}, '\t+$', ''), chr(9))"


def typed_field(i: int) -> str:
    """Field `i` (0-based) of list `f`, typed as in the event record."""
    name = EVENT_FIELDS[i]
    raw = f"f[{i + 1}]"
    if name in ("level", "is_vip", "video_length"):
        return f"CASE WHEN regexp_full_match({raw}, '{INTEGER_TEXT}') THEN TRY_CAST({raw} AS INTEGER) END AS {name}"
    if name in ("start_video_time", "end_video_time", "event_time"):
        return f"CASE WHEN regexp_full_match({raw}, '{INTEGER_TEXT}') THEN TRY_CAST({raw} AS BIGINT) END AS {name}"
    return f"{raw} AS {name}"


NUMBERS_PRESENT = " AND ".join(
    f"{n} IS NOT NULL" for n in ("level", "is_vip", "video_length", "start_video_time", "end_video_time", "event_time")
)

TYPED_FIELDS = ",\n    ".join(typed_field(i) for i in range(len(EVENT_FIELDS)))

RECORD_COLUMNS = ", ".join(EVENT_FIELDS)

# `typed`: every log line with its field count and typed fields; `valid`: the valid lines.
PARSED_LOG_LINES = f"""
split AS (
  SELECT file_name, line_no, {split_expr('line')} AS f FROM log_lines
),
typed AS (
  SELECT file_name, line_no, len(f) AS field_count,
    {TYPED_FIELDS}
  FROM split
),
valid AS (
  SELECT file_name, line_no, {RECORD_COLUMNS} FROM typed
  WHERE field_count = 17 AND {NUMBERS_PRESENT}
)"""

MASK = r"regexp_replace({col}, '([0-9]{{3}})[0-9]{{4}}([0-9]{{4}})', '\1****\2', 'g')"


def mask(col: str) -> str:
    return MASK.format(col=col)


def local_day(col: str) -> str:
    """`yyyyMMdd` of epoch seconds at UTC+8."""
    return f"strftime(make_timestamp(({col} + 28800) * 1000000), '%Y%m%d')"


OTHER_COLUMNS = ", ".join(c for c in EVENT_FIELDS if c not in ("uid", "event_key", "event_time"))

# `cleaned`: the cleaning job's rows (valid, masked, one per event key, with dt).
CLEANED_LOG_LINES = PARSED_LOG_LINES + f""",
masked AS (
  SELECT * REPLACE ({mask('phone')} AS phone) FROM valid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, event_key, event_time ORDER BY {OTHER_COLUMNS}) AS rn
  FROM masked
),
cleaned AS (
  SELECT {RECORD_COLUMNS}, {local_day('event_time')} AS dt FROM ranked WHERE rn = 1
)"""


def ip_number(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '{DOTTED_QUAD}', {i}) AS BIGINT)" for i in range(1, 5)]
    in_range = " AND ".join(f"{p} <= 255" for p in parts)
    return (
        f"CASE WHEN regexp_full_match({col}, '{DOTTED_QUAD}') AND {in_range} "
        f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END"
    )


# Messages of stored partitions at or after the stored offset.
STORED_POSITIONS = """EXISTS (SELECT 1 FROM topic_offset s
          WHERE s.topic = topic_messages.topic AND s.part_id = topic_messages.part_id
            AND topic_messages."offset" >= s."offset")"""


def split_messages(where: str = "TRUE") -> str:
    """`msg`: the topic messages passing `where`, with the split value `f`."""
    return f"""
msg AS (
  SELECT topic, part_id, "offset", broker_time, {split_expr('value')} AS f
  FROM topic_messages WHERE {where}
)"""


def labelled_orders(where: str = "TRUE") -> str:
    """`orders`: counted completed-order messages; `labelled`: with `province` and `dt`."""
    return split_messages(where) + f""",
orders AS (
  SELECT topic, part_id, "offset", f[1] AS uid, f[9] AS ip, TRY_CAST(f[17] AS BIGINT) AS event_time
  FROM msg
  WHERE len(f) = 17 AND f[16] = 'completeOrder'
    AND regexp_full_match(f[17], '{INTEGER_TEXT}') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL
),
numbered AS (
  SELECT *, {ip_number('ip')} AS ip_number FROM orders
),
labelled AS (
  SELECT n.*, coalesce(r.region, '未知') AS province, {local_day('n.event_time')} AS dt
  FROM numbered n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
)"""


def order_page_messages(where: str = "TRUE") -> str:
    """`page`: order-page messages (17 fields, exact key); `non_member`: without members."""
    return split_messages(where) + """,
page AS (
  SELECT topic, part_id, "offset", broker_time, f[1] AS uid, f[17] AS event_text
  FROM msg WHERE len(f) = 17 AND f[16] = 'enterOrderPage'
),
non_member AS (
  SELECT * FROM page WHERE NOT EXISTS (SELECT 1 FROM vip_users v WHERE v.uid = page.uid)
)"""


def recent(col: str, as_of: str, max_age_days: int) -> str:
    return f"date_diff('day', strptime({col}, '%Y%m%d')::DATE, DATE '{as_of}') <= {max_age_days}"


OTHER_COLUMNS_IN_ORDER = ", ".join(f"{c} NULLS FIRST" for c in OTHER_COLUMNS.split(", "))


def merged_into_warehouse(lines: str) -> str:
    """`user_behavior` with the valid lines of a table added; an event with a new row keeps its smallest row."""
    return f"""
WITH {PARSED_LOG_LINES.replace('log_lines', lines)},
new AS (SELECT {RECORD_COLUMNS.replace('phone', mask('phone') + ' AS phone')}, {local_day('event_time')} AS dt FROM valid),
touched AS (
  SELECT * FROM new
  UNION ALL
  SELECT * FROM user_behavior SEMI JOIN new USING (dt, uid, event_key, event_time)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, uid, event_key, event_time ORDER BY {OTHER_COLUMNS_IN_ORDER}) AS rn FROM touched
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT * FROM user_behavior ANTI JOIN new USING (dt, uid, event_key, event_time)
"""
