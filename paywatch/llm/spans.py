"""Where patterns match in a text, as code point positions, with built-in functions only."""

from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,value:string,before:string,since:string>>"
#: How many characters before a match are kept for rules on context.
CONTEXT = 48


def matches(text: str, pattern: str):
    """All leftmost non-overlapping matches of a Java pattern in the column `text`.

    Each has start, end (exclusive), value and `before`: the last characters between the
    previous match and this one, and `since`: the first of them. The text between matches and the matches themselves
    alternate, so adding up their lengths gives the positions.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    # In the pairs x, `0` is the text before a match and `1` the match; the last pair has no match.
    return F.expr(f"""
        aggregate(
            arrays_zip(split({text}, '{quoted}', -1), regexp_extract_all({text}, '{quoted}', 0)),
            cast(struct(0, array()) as struct<at:int,found:{FOUND}>),
            (done, x) -> if(x.`1` is null, done, struct(
                done.at + char_length(x.`0`) + char_length(x.`1`) as at,
                concat(done.found, array(struct(
                    done.at + char_length(x.`0`) as start,
                    done.at + char_length(x.`0`) + char_length(x.`1`) as end,
                    x.`1` as value,
                    right(x.`0`, {CONTEXT}) as before,
                    left(x.`0`, {CONTEXT}) as since))) as found)),
            done -> done.found)""")


def listed(spans):
    """An array of (start, place, kind, end) as `kind:start:end`, by start and then by place of the kind."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def as_kind(found, place: int, kind: str):
    """Matches in the form that `listed` takes."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), m["end"].alias("end")))
