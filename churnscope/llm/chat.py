"""Formatting conversations for training, checked by a grammar round trip.

A conversation becomes one string in which control marks delimit the turns:

    <s>[TURN user]text[/TURN][TURN assistant]text[/TURN]</s>

A deterministic parser reads the string back.  Where the turns it recovers
differ from the source, because a text contains marks of its own, the marks
inside texts are escaped with a backslash, and the result is parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anything a parser could take for a mark, also of other common templates,
#: after any number of backslashes.
MARKS = r"([<\[])(\\*)(/?(?:s>|INST\]|TURN[\] ]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]|TURN[\] ]))"

#: A turn's text ends at the first mark that isn't escaped.
TURN = r"(?s)\[TURN ([^\]]*)\](.*?)(?=[<\[]/?(?:s>|INST\]|TURN[\] ]))"

#: Turns joined into one string before a conversation's strings are gathered.
CHUNK = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn; roles are percent-encoded, so any string is a valid role."""
    return F.concat(F.lit("[TURN "), F.url_encode(role), F.lit("]"), text, F.lit("[/TURN]"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``struct(role, text)``."""
    found = [F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)) for group in (1, 2)]
    return F.zip_with(*found, lambda role, text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``escaped``, whether some text
    had to be escaped.

    Turns stand in order of ``turn``, ties in order of role and text; repeated
    rows are repeated turns.  Null roles and texts count as empty.  A turn is
    rendered as it is and parsed; if that doesn't give back the turn, it is
    escaped and parsed again, and the query fails if it still differs.  Long
    conversations are joined in chunks of turns first, so that what meets in
    the last step is one string per chunk.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), source.alias("source"), render(role, text).alias("plain"))
    tried = plain.select("*", (parse(F.col("plain")) == F.col("source")).alias("same"))
    turn = F.when(F.col("same"), F.col("plain")).otherwise(render(F.col("role"), escape(F.col("text"))))
    rendered = tried.select("conv_id", "turn", "role", "text", "source", turn.alias("formatted"), (~F.col("same")).alias("escaped"))
    checked = F.when(~F.col("escaped") | (parse(F.col("formatted")) == F.col("source")), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted turn does not parse back to its source"))
    )
    joined = lambda parts: F.array_join(F.transform(F.array_sort(parts), lambda p: p["formatted"]), "")
    chunks = (
        rendered.select("conv_id", F.floor(F.col("turn") / CHUNK).alias("chunk"), "escaped", F.struct("turn", "role", "text", checked.alias("formatted")).alias("part"))
        .groupBy("conv_id", "chunk")
        .agg(joined(F.collect_list("part")).alias("formatted"), F.max("escaped").alias("escaped"))
    )
    body = joined(F.collect_list(F.struct("chunk", "formatted")))
    return chunks.groupBy("conv_id").agg(F.concat(F.lit("<s>"), body, F.lit("</s>")).alias("formatted"), F.max("escaped").alias("escaped"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer sees of each formatted conversation, parsed from the
    string: turns, their digest, and the text under the loss mask (all
    assistant texts in order)."""
    turns = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"), loss.alias("loss")).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
