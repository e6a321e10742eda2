"""Main-text extraction by a recurrent block labeller.

A page is the sequence of its leaf blocks. Each block is described by an embedding of its tag path,
a vector of its hashed words and a few counts. A bidirectional LSTM reads the whole sequence, so
every block is classified in the context of the entire page (Leonhardt, Anand and Khosla,
"Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

The network is trained on a bounded sample of pages. Extraction needs no shuffle.
"""

import warnings
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from barovane.llm import arrays, lstm
from barovane.llm.arrays import Words
from barovane.llm.html_blocks import Block, leaf_blocks
from barovane.llm.html_supervision import (
    LabelledBlocks,
    SyntheticPageGenerator,
    article_texts,
    labels_from_markup,
)
from barovane.llm.tables import bounded_sample, uniform, sanitize_text
from barovane.llm.workers import map_texts

PATH_BUCKETS = 2**13
PATH_DIMENSIONS = 12
WORD_BUCKETS = 32
UNITS = 16

_COUNTS = 3
_PAGES_PER_BATCH = 40
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class EncodedPages:
    """The blocks of some pages as network inputs. ``offsets`` says where each page begins."""

    offsets: np.ndarray
    content: np.ndarray
    marks: np.ndarray
    mark_offsets: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]]) -> "EncodedPages":
        """Hash the marks and words of all blocks."""
        blocks = [block for page in pages for block in page]
        paths = {block.path for block in blocks}
        hashed = {
            path: sorted(zlib.crc32(mark.encode()) % PATH_BUCKETS for mark in path)
            for path in paths
        }
        return cls(
            arrays.sizes_to_offsets([len(page) for page in pages]),
            _content_features(blocks),
            np.array(
                [bucket for block in blocks for bucket in hashed[block.path]], np.intp
            ),
            arrays.sizes_to_offsets([len(block.path) for block in blocks]),
        )


@dataclass(frozen=True)
class BlockLabeller:
    """The weights of the LSTM, and under ``marks`` the embeddings that add up to a tag path's."""

    weights: lstm.Weights

    def read(self, pages: EncodedPages) -> lstm.ForwardPass:
        """Run the network. A positive logit means that a block belongs to the article."""
        paths = arrays.segment_sums(
            self.weights["marks"][pages.marks], pages.mark_offsets
        )
        return lstm.ForwardPass(
            self.weights, np.hstack([paths, pages.content]), pages.offsets
        )

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """The article blocks of each page, one to a line."""
        pages = [leaf_blocks(html) for html in htmls.to_pylist()]
        kept = iter((self.read(EncodedPages.of(pages)).logits > 0).tolist())
        return pa.array(
            ["\n".join(block.text for block in page if next(kept)) for page in pages],
            pa.string(),
        )


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_bytes: int = 80_000_000,
    redrawn_pages: int = 2400,
    epochs: int = 5,
) -> BlockLabeller:
    """Train on at most ``max_pages`` sampled pages, drawn whole until they reach ``max_bytes``.

    These are labelled by their own markup, and their articles are set into ``redrawn_pages`` other
    layouts. If the sample holds no article or prose to learn from, a warning is given and the
    labeller keeps every block.
    """
    sample = bounded_sample(
        pages.select(sanitize_text("html").alias("html")), uniform("html"), max_pages
    )
    earlier = Window.orderBy(uniform("html")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = sample.withColumn(
        "before", zeroifnull(F.sum(octet_length("html")).over(earlier))
    )
    parsed = [
        leaf_blocks(row.html)
        for row in sorted(drawn.filter(col("before") < max_bytes).collect())
    ]
    random = np.random.default_rng(0)
    weights = lstm.init_weights(PATH_DIMENSIONS + WORD_BUCKETS + _COUNTS, UNITS, random)
    labeller = BlockLabeller(
        weights | {"marks": np.zeros((PATH_BUCKETS, PATH_DIMENSIONS))}
    )
    articles = list(filter(None, map(article_texts, parsed)))
    if not articles:
        warnings.warn(
            "the sampled pages hold no article or prose to learn from, so every block will be kept",
            RuntimeWarning,
            stacklevel=2,
        )
        return BlockLabeller(labeller.weights | {"readout_bias": np.array([np.inf])})
    redrawing = SyntheticPageGenerator(articles, seed=0)
    examples = [
        *filter(None, map(labels_from_markup, parsed)),
        *(redrawing.page() for _ in range(redrawn_pages)),
    ]
    _train(
        labeller,
        [examples[place] for place in random.permutation(len(examples))],
        epochs,
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text``: the blocks of ``html`` that belong to the article, in order, one to a line.

    Every row is read whole and on its own. Null, empty and text-free pages give an empty text, and
    broken markup is read as far as it makes sense.
    """
    text = map_texts(
        pages.sparkSession, labeller.main_texts, "string", sanitize_text("html")
    )
    return pages.withColumn("text", text)


def _content_features(blocks: list[Block]) -> np.ndarray:
    """Per block: the share of its words in each bucket, its length, links, and a sentence's end."""
    words = Words.of(pa.array([block.text for block in blocks], pa.string()))
    buckets = (arrays.hash_strings(words.vocabulary) % WORD_BUCKETS).astype(np.intp)[
        words.ids
    ]
    counts = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=len(blocks) * WORD_BUCKETS
    )
    return np.column_stack(
        [
            counts.reshape(-1, WORD_BUCKETS) / words.counts[:, None],
            np.log(words.counts) / 2 - 1,
            [block.link_share for block in blocks],
            [block.text[-1] in ".!?。" for block in blocks],
        ]
    )


def _train(
    labeller: BlockLabeller, examples: list[LabelledBlocks], epochs: int
) -> None:
    """Minimise the blocks' cross-entropy by backpropagation through time."""
    batches = []
    for first in range(0, len(examples), _PAGES_PER_BATCH):
        chosen = examples[first : first + _PAGES_PER_BATCH]
        encoded = EncodedPages.of([[block for block, _ in page] for page in chosen])
        batches.append(
            (encoded, np.array([label for page in chosen for _, label in page]))
        )
    optimiser = lstm.Adam(labeller.weights)
    schedule = batches * epochs
    for step, (encoded, labels) in enumerate(schedule):
        run = labeller.read(encoded)
        gradients, by_inputs = run.gradients(
            (arrays.sigmoid(run.logits) - labels) / len(labels)
        )
        gradients["marks"] = np.zeros((PATH_BUCKETS, PATH_DIMENSIONS))
        by_mark = by_inputs[:, :PATH_DIMENSIONS].repeat(
            np.diff(encoded.mark_offsets), axis=0
        )
        np.add.at(gradients["marks"], encoded.marks, by_mark)
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / len(schedule)))
