"""Known licences in documents, found by digests of canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.llm.licence_texts import LICENCES

# Spellings that licence matching treats as equal: variant, canonical form.
SPELLINGS = (
    ("licence", "license"), ("acknowledgement", "acknowledgment"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("favour", "favor"), ("fulfilment", "fulfillment"), ("initialise", "initialize"),
    ("judgement", "judgment"), ("labelled", "labeled"), ("merchantibility", "merchantability"), ("non-commercial", "noncommercial"),
    ("organisation", "organization"), ("per cent", "percent"), ("sub-license", "sublicense"), ("utilisation", "utilization"),
    ("whilst", "while"), ("copyright owner", "copyright holder"), ("https://", "http://"),
)

# Nearly every licence speaks of a licence or of what is permitted. No step below makes or hides these stems.
STEMS = ("licen", "permi")


def canonical_text(text: Column) -> Column:
    """Text as licences are compared: lower case, without copyright lines, punctuation and layout, and
    with one spelling of each word."""
    text = F.lower(text)
    marked = text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("all rights reserved")
    line = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b(?! (?:holder|owner|notice|law|license))|\(c\)|©|all rights reserved)[^\n]*$"
    text = F.when(marked, F.regexp_replace(text, line, " ")).otherwise(text)
    for variant, form in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(form))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: license_id and text."""
    return spark.createDataFrame([(name, text) for name, texts in LICENCES.items() for text in texts], "license_id string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are, or hold on a line of their own, the whole text of a known licence.

    Takes doc_id and text of ``docs`` and license_id and text of ``known`` and returns one row per
    document, licence and scope: doc_id, license_id, scope (``document`` when the entire text is the
    licence, else ``line``) and n_places (1, or the number of such lines). Texts without a letter or
    digit match nothing, and neither do null ones. Repeated rows are counted together; several names
    of one licence text each give a row.
    """
    digest = F.sha2(canonical_text(F.col("text")).cast("binary"), 256).alias("digest")
    filled = F.col("text").rlike(r"[\p{L}\p{N}]")
    digests = known.where(filled).select(F.col("license_id").cast("string").alias("license_id"), digest).distinct()
    stemmed = F.lower("text").contains(STEMS[0]) | F.lower("text").contains(STEMS[1])
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(filled)
    # If all known texts have a stem, only texts with one can equal them, and the others need no digest.
    if known.where(filled & ~stemmed).isEmpty():
        plain = plain.where(stemmed)
    whole = plain.select("doc_id", F.lit("document").alias("scope"), digest)
    lines = plain.where(F.contains("text", F.lit("\n"))).select("doc_id", F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    every = whole.union(lines.select("doc_id", F.lit("line").alias("scope"), digest))
    return every.join(digests, "digest").groupBy("doc_id", "license_id", "scope").agg(F.count("*").alias("n_places"))
