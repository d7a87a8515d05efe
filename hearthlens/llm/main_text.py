"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of style nodes: elements with the
same path of tags, classes and ids.  A node's importance has two sides:

* Presentation: parts that their markup names as navigation, footer, form,
  advert, comments and so on have none.
* Content: the entropy of the node's texts over the host's pages.  A text that
  stands on one page only is worth 1; one on all pages is worth 0.

Repeated texts go from every page, inside articles too, if they or their node
as a whole have low importance; what is left is the page's text.  A heading or
label is judged together with the text below it, so that "Ingredients" stays
above different lists.  Copies and
near copies of a page count as one page, so an article that a site carries many
times is not taken for a template (L. Yi, B. Liu, X. Li, Eliminating Noisy
Information in Web Pages for Data Mining, 2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.page_tree import page_blocks
from hearthlens.llm.staging import staged
from hearthlens.llm.url_rules import url_host

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 3

# On fewer pages, texts must repeat on a larger part of them to go.
MANY_PAGES = 10

# Texts inside articles go only if they stand on so large a part of the host's pages.
LEAST_SHARE_INSIDE = 0.5

# Pages whose main text is shared to this part are near copies.
COPIED_SHARE = 0.8


_BLOCKS = pa.list_(pa.struct([("node", pa.int64()), ("open", pa.bool_()), ("content", pa.int64()), ("text", pa.string())]))


def _signed(digest: int) -> int:
    return digest - 2**63


def _page_hash() -> Column:
    return F.xxhash64(F.transform("blocks", lambda block: block["text"]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page but those that markup names as noise.

    ``open`` ones are outside of a main element; ``content`` stands for the node and what is judged as one text.
    """
    for batch in batches:
        pages = []
        for html in batch.column("html"):
            blocks, below = [], ""
            for block in reversed([block for block in page_blocks(html.as_py()) if not block.noise]):
                judged = f"{block.text}\n{below}" if block.label else block.text
                content = _signed(xxhash.xxh64_intdigest(judged, block.node))
                blocks.append({"node": _signed(block.node), "open": not block.inside_main, "content": content, "text": block.text})
                below = str(content) if block.label else block.text
            pages.append(blocks[::-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_key"), batch.column("host"), pa.array(pages, _BLOCKS)], ["page_key", "host", "blocks"]
        )


def _copy_weights(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """(host, page, weight) of near-copied pages: one over the number of pages that share most of their main text."""
    shared = blocks.groupBy("host", "node", "content").agg(F.count("*").alias("n")).filter("n > 1")
    found = blocks.filter("own_text").join(staged(spark, shared, "shared-texts"), ["host", "node", "content"], "left")
    # All but a small part of the text stands on at least so many pages.
    copies = F.percentile(F.coalesce("n", F.lit(1)), 1 - COPIED_SHARE, F.col("size"))
    pages = found.groupBy("host", "page").agg((1 / copies).alias("weight"))
    return staged(spark, pages.filter("weight < 1"), "copied-pages")


def unimportant_texts(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """(site, of_page, texts): what goes from each page because it repeats over the pages of its host."""
    all_open = F.forall("blocks", lambda block: block["open"])
    blocks = parsed.select("host", _page_hash().alias("page"), all_open.alias("all_open"), F.explode("blocks").alias("block"))
    own_text, size = F.col("all_open") | ~F.col("block.open"), F.length("block.text").cast("long")
    blocks = blocks.select("host", "page", "block.node", "block.open", "block.content", own_text.alias("own_text"), size.alias("size")).distinct()
    blocks = staged(spark, blocks, "page-texts")
    weight = F.coalesce("weight", F.lit(1.0)).alias("weight")
    blocks = blocks.join(_copy_weights(spark, blocks), ["host", "page"], "left").select("host", "page", "node", "open", "content", weight)
    seen = blocks.groupBy("host", "node", "open", "content").agg(F.greatest(F.sum("weight"), F.lit(1.0)).alias("n"))
    # Articles differ in markup, so what a rare node of theirs holds is measured against all pages of the host.
    on_pages = blocks.select("host", F.when(F.col("open"), F.col("node")).alias("of"), "page", "weight").distinct()
    all_pages = blocks.select("host", F.lit(None).cast("long").alias("of"), "page", "weight").distinct()
    on_pages = on_pages.filter("of is not null").union(all_pages).groupBy("host", "of").agg(F.sum("weight").alias("pages"))
    # Each page's text counts once, so a text on n pages weighs n.
    of = F.struct("host", F.when(F.col("open"), F.col("node")).alias("of"))
    nodes = seen.groupBy("host", "node", "open").agg((F.sum(F.log("n") * F.col("n")) / F.sum("n")).alias("repetition"))
    on_pages = on_pages.filter(F.col("pages") >= LEAST_PAGES).select(F.struct("host", "of").alias("counted"), "pages")
    nodes = nodes.join(on_pages, of == F.col("counted")).drop("open", "counted")
    repeated = seen.filter("n >= 2").join(nodes, ["host", "node"]).filter(F.col("open") | (F.col("n") >= LEAST_SHARE_INSIDE * F.col("pages")))
    importance = 1 - F.greatest("repetition", F.log("n")) / F.log("pages")
    low = repeated.filter(importance < LEAST_IMPORTANCE * F.least(F.lit(1.0), F.col("pages") / MANY_PAGES))
    gone = blocks.select("host", "page", "content").join(low.select("host", "content").distinct(), ["host", "content"])
    return gone.groupBy(F.col("host").alias("site"), F.col("page").alias("of_page")).agg(F.collect_set("content").alias("texts"))


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Blocks are in page order, one a line.  Null, empty and textless pages have
    an empty text; pages without a host are a site of their own.  Below
    ``LEAST_PAGES`` different pages a node's texts tell nothing, and only the
    markup decides.  Repeated rows are all kept.
    """
    key, host = F.struct("page_id", "url").alias("page_key"), F.coalesce(url_host(F.col("url")), F.lit("")).alias("host")
    sites = pages.select(key, host, "html")
    schema = f"page_key {sites.schema['page_key'].dataType.simpleString()}, host string, blocks array<struct<node:long,open:boolean,content:long,text:string>>"
    parsed = staged(spark, sites.mapInArrow(_parsed, schema), "page-blocks")
    low = staged(spark, unimportant_texts(spark, parsed), "style-nodes")
    important = F.filter("blocks", lambda block: ~F.coalesce(F.array_contains("texts", block["content"]), F.lit(False)))
    text = F.array_join(F.transform(important, lambda block: block["text"]), "\n")
    return parsed.join(low, (F.col("host") == F.col("site")) & (_page_hash() == F.col("of_page")), "left").select("page_key.*", text.alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return main_texts(spark, pages).withColumn("n_chars", F.length("text").cast("long"))
