"""Record keys of events.

Keys spread a topic's records over its partitions while keeping related
records together. ``H(s)`` is the MD5 of ``s`` as an unsigned 128-bit number
modulo 1,000,000, as decimal text. A value is "set" when it is not null, not
empty and, for numbers, not 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.hashing import md5_key


def is_set_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def is_set_number(c: Column) -> Column:
    """For a number given as text: present, non-empty and not zero."""
    n = c.try_cast("double")
    return c.isNotNull() & (c != "") & (n.isNull() | (n != 0))


def epoch_hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def law_key(law_id: Column, ministry_code: Column, event_time: Column, event_id: Column) -> Column:
    """``ministry_{code mod 3}`` with a ministry code, else ``H(law_id + '_' + epoch hour)``."""
    code = ministry_code.try_cast("long")
    return (F.when(is_set_text(law_id) & is_set_number(ministry_code),
                   F.concat(F.lit("ministry_"), F.pmod(code, F.lit(3)).cast("string")))
            .when(is_set_text(law_id),
                  md5_key(F.concat(law_id, F.lit("_"), epoch_hour(event_time).cast("string"))))
            .otherwise(event_id))


def size_bucket(size: Column) -> Column:
    return F.when(size > 50_000, "large").when(size > 10_000, "medium").otherwise("small")


def content_key(law_id: Column, content_size: Column, event_id: Column) -> Column:
    """``H(law_id + '_' + size bucket)`` with a size, the law id without one."""
    size = content_size.try_cast("long")
    return (F.when(is_set_text(law_id) & is_set_number(content_size),
                   md5_key(F.concat(law_id, F.lit("_"), size_bucket(size))))
            .when(is_set_text(law_id), law_id)
            .otherwise(event_id))


def article_key(master_no: Column, ministry_code: Column, article_no: Column, event_id: Column) -> Column:
    """Groups of ten article numbers, by ministry when one is set, else by master number."""
    n = article_no.try_cast("long")
    g = F.floor(n / 10).cast("long").cast("string")
    code_set = is_set_number(ministry_code)
    code = ministry_code.try_cast("long").cast("string")
    grouped = F.when(code_set, md5_key(F.concat(F.lit("ministry_"), code, F.lit("_group_"), g))) \
        .otherwise(md5_key(F.concat(master_no, F.lit("_group_"), g)))
    ungrouped = F.when(code_set, md5_key(F.concat(F.lit("ministry_"), code, F.lit("_"), master_no))) \
        .otherwise(master_no)
    return (F.when(~is_set_text(master_no), event_id)
            .when(n.isNotNull(), grouped)
            .otherwise(ungrouped))


def batch_key(job_id: Column, event_id: Column) -> Column:
    return F.when(is_set_text(job_id), job_id).otherwise(event_id)


def notification_key(severity: Column) -> Column:
    """``'0'`` for error and critical notices, ``'1'`` otherwise (also without severity)."""
    return F.when(F.coalesce(severity.isin("error", "critical"), F.lit(False)), "0").otherwise("1")
