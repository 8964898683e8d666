"""The main text of web pages: flat blocks classified by a decision tree.

Every block is described by its word count and link density, those of its
neighbours, and its place in the page. A small labelled table trains the tree,
which then becomes a Spark expression over each page's blocks.

Odd input: a null or empty page, or one without main text, gives an empty
text. Repeated rows are all returned. An empty table gives an empty result.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.llm.html_blocks import blocks

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place", "hint")
BLOCK = T.StructType([T.StructField("text", T.StringType())] + [T.StructField(f, T.DoubleType()) for f in FEATURES])

#: Labelled blocks: the features in the order of ``FEATURES``, then 1 for main text.
LABELLED = """
1 1.0 0 0.0 1 1.0 -1 0 0
1 1.0 1 1.0 1 1.0 -1 0 0
2 1.0 1 1.0 9 0.0 -1 0 0
8 0.0 1 1.0 11 0.0 -1 0 0
5 0.0 1 1.0 60 0.0 -1 0 0
12 0.1 80 0.0 0 0.0 -1 0 0
9 0.0 3 0.0 0 0.0 -1 0 0
40 0.0 70 0.0 35 0.0 -1 0 0
90 0.0 12 0.0 40 0.1 -1 0 0
25 0.3 60 0.0 10 1.0 -1 0 0
14 0.0 2 1.0 120 0.0 -1 0 0
150 0.1 30 0.0 20 0.0 -1 0 0
10 0.0 8 0.0 10 0.0 1 0 1
11 0.0 5 0.0 45 0.0 1 0 1
60 0.0 10 0.0 80 0.0 1 0 1
1 0.0 50 0.0 70 0.0 1 0 1
2 0.0 30 0.0 12 0.1 1 0 1
120 0.0 1 0.0 3 0.0 1 0 1
35 0.2 60 0.0 40 0.0 1 0 1
4 0.0 90 0.0 9 0.0 1 0 1
1 1.0 40 0.0 50 0.0 1 0 1
7 0.5 20 0.0 30 0.0 1 0 1
200 0.0 0 0.0 0 0.0 1 0 1
3 0.0 0 0.0 0 0.0 1 0 1
45 0.0 12 0.0 60 0.0 0 0 1
80 0.1 45 0.0 70 0.0 0 0 1
70 0.0 80 0.1 20 0.0 0 0 1
20 0.0 70 0.0 50 0.0 0 0 1
30 0.0 5 0.0 25 0.0 0 0 1
9 0.0 30 0.0 60 0.0 0 0 1
25 0.0 3 1.0 40 0.0 0 0 1
16 0.0 22 0.0 18 0.1 0 0 1
60 0.0 50 0.0 6 1.0 0 0 1
40 0.0 60 0.0 0 0.0 0 0 1
25 0.1 40 0.0 3 1.0 0 0 1
90 0.0 2 1.0 4 1.0 0 0 1
2 1.0 3 1.0 2 1.0 0 0 0
3 0.9 2 1.0 4 1.0 0 0 0
5 1.0 4 1.0 45 0.0 0 0 0
12 0.8 70 0.0 3 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0
6 0.2 3 1.0 0 0.0 0 0 0
3 0.0 5 0.8 2 1.0 0 0 0
30 0.7 10 1.0 8 0.9 0 0 0
18 0.6 25 0.0 4 1.0 0 0 0
5 0.3 2 0.9 1 1.0 0 0 0
60 0.0 10 0.0 80 0.0 1 1 1
8 0.0 0 0.0 60 0.0 1 1 1
7 0.0 3 1.0 45 0.0 1 1 1
20 0.0 40 0.0 30 0.0 1 1 1
35 0.1 60 0.0 5 1.0 1 1 1
12 0.0 5 0.0 9 0.0 1 1 1
3 0.0 2 0.0 6 0.0 1 1 1
10 0.0 2 1.0 12 0.0 1 1 1
8 1.0 3 1.0 14 0.0 1 1 0
14 0.0 8 1.0 9 1.0 1 1 0
18 0.0 7 1.0 6 1.0 1 1 0
6 0.9 40 0.0 4 1.0 1 1 0
2 1.0 2 1.0 2 1.0 1 1 0
60 0.0 50 0.0 40 0.0 0 1 1
30 0.0 6 0.0 45 0.0 0 1 1
7 0.0 3 1.0 50 0.0 0 1 1
12 0.0 4 1.0 2 1.0 0 1 0
6 0.0 2 0.0 3 0.0 0 1 0
9 0.8 5 1.0 40 0.0 0 1 0
7 0.0 2 1.0 45 0.0 0 0 1
4 0.0 60 0.0 50 0.0 0 0 1
3 0.0 40 0.0 70 0.0 0 0 1
6 0.0 3 1.0 30 0.0 0 0 1
2 0.0 80 0.0 35 0.0 0 0 1
5 0.0 55 0.0 25 0.0 0 0 1
8 0.0 0 0.0 60 0.0 0 0 1
1 0.0 30 0.0 40 0.0 0 0 1
12 0.0 50 0.0 45 0.0 0 0 1
10 0.0 35 0.0 8 0.0 0 0 1
5 0.0 50 0.0 3 1.0 0 0 1
9 0.0 45 0.0 0 0.0 0 0 1
11 0.0 28 0.1 4 0.0 0 0 1
40 0.3 50 0.0 60 0.0 0 0 1
30 0.25 40 0.0 35 0.1 0 0 1
25 0.4 60 0.0 30 0.0 0 0 1
14 0.3 45 0.0 50 0.0 0 0 1
10 0.4 35 0.0 40 0.0 0 0 1
50 0.2 3 1.0 40 0.0 0 0 1
22 0.35 5 0.0 60 0.0 0 0 1
4 0.0 3 1.0 5 1.0 0 0 0
3 0.0 4 0.9 2 1.0 0 0 0
6 0.0 3 1.0 4 0.0 0 0 0
5 0.0 4 0.0 3 0.0 0 0 0
2 0.0 3 0.0 6 0.0 0 0 0
8 0.0 2 1.0 2 1.0 0 0 0
9 0.0 6 0.0 2 1.0 0 0 0
3 1.0 50 0.0 60 0.0 0 0 0
5 0.9 60 0.0 40 0.0 0 0 0
4 0.8 40 0.0 2 1.0 0 0 0
8 0.7 30 0.0 50 0.0 0 0 0
20 0.7 4 1.0 5 1.0 0 0 0
3 1.0 40 0.0 50 0.0 1 0 1
6 0.9 20 0.0 30 0.0 1 0 1
12 1.0 8 1.0 15 1.0 1 0 1
5 1.0 4 1.0 6 1.0 1 0 1
2 1.0 3 1.0 2 1.0 1 0 1
4 1.0 5 1.0 70 0.0 1 0 1
9 0.8 60 0.0 4 1.0 1 0 1
30 0.7 12 0.0 5 0.0 1 0 1
4 0.0 3 0.0 5 0.0 1 0 1
6 0.0 2 1.0 3 1.0 1 0 1
9 0.0 3 1.0 4 0.0 1 0 1
2 0.0 4 0.0 3 1.0 1 0 1
5 0.0 0 0.0 2 1.0 1 0 1
15 0.0 6 1.0 5 1.0 1 0 1
8 0.2 2 0.0 7 1.0 1 0 1
3 0.5 5 0.0 2 0.0 1 0 1
4 0.0 2 1.0 8 1.0 0 0 0
5 0.0 12 1.0 9 0.9 0 0 0
7 0.1 9 1.0 14 1.0 0 0 0
3 0.0 20 0.8 6 1.0 0 0 0
4 1.0 2 0.0 30 0.0 1 0 1
6 1.0 0 0.0 12 0.0 1 0 1
2 0.8 3 1.0 9 0.0 1 0 1
12 0.0 50 0.0 4 1.0 0 0 1
16 0.1 40 0.0 3 1.0 0 0 1
9 0.0 60 0.0 2 1.0 0 0 1
18 0.0 30 0.0 6 1.0 0 0 1
40 0.3 30 0.0 4 1.0 0 0 1
28 0.3 3 1.0 5 1.0 0 0 1
5 0.0 40 0.0 0 0.0 0 0 1
4 0.0 30 0.0 5 0.0 0 0 1
8 0.0 35 0.0 3 0.0 0 0 1
9 0.0 4 1.0 3 0.0 0 0 0
12 0.0 3 0.0 4 0.0 0 0 0
5 0.0 3 1.0 8 0.0 0 0 0
6 0.0 5 0.0 9 0.0 0 0 0
4 0.0 9 0.0 7 0.0 0 0 0
40 0.0 2 0.0 3 0.0 0 0 1
25 0.0 5 0.0 4 0.0 0 0 1
60 0.1 1 0.0 2 0.0 0 0 1
30 0.2 4 0.0 0 0.0 0 0 1
80 0.0 0 0.0 0 0.0 0 0 1
22 0.3 3 0.0 5 0.0 0 0 1
18 0.3 3 1.0 40 0.0 0 0 1
35 0.4 4 1.0 6 0.0 0 0 1
30 0.4 6 1.0 25 0.0 0 0 1
6 0.0 4 0.0 50 0.0 0 0 1
4 0.0 6 0.0 40 0.0 0 0 1
3 0.0 8 0.1 60 0.0 0 0 1
10 0.0 5 0.0 25 0.0 0 0 1
3 0.0 0 0.0 4 1.0 0 0 0
5 0.0 0 0.0 2 0.0 0 0 0
""".strip()


@F.arrow_udf(T.ArrayType(BLOCK))
def page_blocks(html: pa.Array) -> pa.Array:
    """The text blocks of each page with the features of ``FEATURES``."""
    pages = []
    for page in html:
        own = blocks(page.as_py() or "")
        edge = ("", 0, 0.0, 0)
        pages.append([
            dict(zip(BLOCK.names, (b[0], *map(float, (b[1], b[2], before[1], before[2], after[1], after[2], *b[3:])))))
            for before, b, after in zip([edge, *own], own, [*own[1:], edge])])
    return pa.array(pages, pa.list_(pa.struct([("text", pa.string())] + [(f, pa.float64()) for f in FEATURES])))


def train(spark: SparkSession, labelled: str = LABELLED):
    """A decision tree fitted to labelled blocks, one per line."""
    rows = [[float(x) for x in line.split()] for line in labelled.splitlines()]
    table = spark.createDataFrame([(Vectors.dense(r[:-1]), r[-1]) for r in rows], ["features", "label"])
    return DecisionTreeClassifier(maxDepth=8, seed=1).fit(table)


def as_condition(model, block: Column) -> Column:
    """The tree's verdict on a block as a Spark expression."""
    def branch(node) -> Column:
        if node.numDescendants() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        left = block[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(left, branch(node.leftChild())).otherwise(branch(node.rightChild()))

    return branch(model._call_java("rootNode"))


def extract(pages: DataFrame, model=None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: id, url, ``text`` (main blocks in page order, an empty line between them) and ``n_chars``."""
    is_main = functools.partial(as_condition, model or train(pages.sparkSession))
    found = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), page_blocks(F.col(html)).alias("blocks"))
    text = F.array_join(F.transform(F.filter("blocks", is_main), lambda b: b["text"]), "\n\n")
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
