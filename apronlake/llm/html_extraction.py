"""Extract the main text of web pages with a recurrent block labeller.

Each block of a page is encoded as a vector of tag-path, hashed bag-of-words and shape features. A
bidirectional LSTM reads all blocks of the page and labels each as article or boilerplate (based on
Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from apronlake.llm import bilstm
from apronlake.llm.batches import apply_batch_udf
from apronlake.llm.columns import with_struct_fields, text_or_empty
from apronlake.llm.html_blocks import Block, name_mark, split_blocks
from apronlake.llm.html_layouts import BOILERPLATE, SyntheticLayout
from apronlake.llm.sampling import bounded_sample

# Training set limits: the maximum number of pages sampled from a crawl, the maximum page length,
# and the number of synthetic layouts generated from the sampled words.
SAMPLE_PAGES = 200
SAMPLE_PAGE_CHARS = 200_000
NUM_SYNTHETIC_LAYOUTS = 1600

_TOLERANCE = 0.002
_MAX_PATH_TOKENS = 512
_WORD_BUCKETS = 64
_NUM_SHAPE_FEATURES = 10

# Header tokens are excluded because a header inside an article contains its title.
_BOILERPLATE_TOKENS = frozenset(
    token
    for section, (tags, class_names) in BOILERPLATE.items()
    if section != "header"
    for token in [*tags.split(), *map(name_mark, class_names.split())]
)

LabelledPage = tuple[list[Block], list[bool]]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier. ``marks`` maps each tag-path token to its feature index."""

    marks: dict[str, int]
    weights: bilstm.Weights

    @classmethod
    def fit(cls, pages: Sequence[LabelledPage]) -> "BlockLabeller":
        """Train on ``(blocks, labels)`` pairs, where a true label indicates an article block."""
        page_counts = Counter(
            token
            for blocks, _ in pages
            for token in set().union(*(block.path for block in blocks))
        )
        top_tokens = sorted(
            page_counts, key=lambda token: (-page_counts[token], token)
        )[:_MAX_PATH_TOKENS]
        vocab = {token: index for index, token in enumerate(top_tokens)}
        features = [_extract_features(blocks, vocab) for blocks, _ in pages]
        labels = [np.array(labels) for _, labels in pages]
        return cls(vocab, bilstm.train(features, labels, _TOLERANCE))

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """Return the article text of each page, one block per line."""
        pages = [split_blocks(html) for html in htmls]
        embeddings = [
            bilstm.embed(self.weights, _extract_features(page, self.marks))
            for page in pages
        ]
        return [
            "\n".join(block.text for block in compress(page, labels))
            for page, labels in zip(pages, bilstm.predict(self.weights, embeddings))
        ]


def _extract_features(blocks: list[Block], vocab: dict[str, int]) -> np.ndarray:
    """Return one feature row per block: multi-hot tag path, hashed term frequencies and shape."""
    if not blocks:
        return np.zeros(
            (0, len(vocab) + _WORD_BUCKETS + _NUM_SHAPE_FEATURES), np.float32
        )
    texts, paths, link_densities, num_closed, num_opened, containers = zip(*blocks)

    path_indices = {path: index for index, path in enumerate(set(paths))}
    # Ignore tokens common to every path, such as a page-wide <form>, since they carry no signal.
    common_tokens = (
        frozenset.intersection(*path_indices)
        if len(set(containers)) > 2
        else frozenset()
    )
    path_vectors = np.zeros((len(path_indices), len(vocab)), np.float32)
    for path, index in path_indices.items():
        path_vectors[
            index, [vocab[token] for token in path - common_tokens if token in vocab]
        ] = 1

    words = [text.encode().lower().split() for text in texts]
    word_counts = np.array([len(block_words) for block_words in words])
    buckets = (
        np.fromiter(map(crc32, chain.from_iterable(words)), np.int64) % _WORD_BUCKETS
    )
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + buckets
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)

    non_link_counts = word_counts * (1 - np.array(link_densities))
    container_totals = np.bincount(containers, non_link_counts)[list(containers)]
    shape_features = [
        np.ones(len(blocks)),
        np.log1p(np.minimum(word_counts, 150)) / 3,
        link_densities,
        [text[-1] in ".!?" for text in texts],
        np.minimum(num_closed, 4) / 2,
        np.minimum(num_opened, 4) / 2,
        np.diff(containers, prepend=-1) == 0,
        container_totals / (non_link_counts.sum() + 1),
        container_totals == container_totals.max(),
        (non_link_counts.cumsum() - non_link_counts / 2) / (non_link_counts.sum() + 1),
    ]
    token_features = path_vectors[
        [path_indices[path] for path in paths]
    ], bucket_counts / (word_counts[:, None] + 8)
    return np.hstack([*token_features, np.array(shape_features).T], dtype=np.float32)


def _label_from_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label a page from its markup, or return None if it has an ambiguous block or no article."""
    labels = [block.path.isdisjoint(_BOILERPLATE_TOKENS) for block in blocks]
    is_unambiguous = all("article" in block.path for block in compress(blocks, labels))
    return (blocks, labels) if is_unambiguous and any(labels) else None


def _label_from_layout(layout: SyntheticLayout) -> LabelledPage:
    blocks = split_blocks(layout.html)
    return blocks, [block.text in layout.article for block in blocks]


def build_training_pages(
    htmls: Sequence[str], num_layouts: int = NUM_SYNTHETIC_LAYOUTS
) -> list[LabelledPage]:
    """Return markup-labelled pages plus ``num_layouts`` synthetic pages of the input's words."""
    pages = [split_blocks(html) for html in htmls]
    words = [
        word for blocks in pages for block in blocks for word in block.text.split()
    ]
    words = [word for word in words if word.isalpha() and len(word) < 30] + list(
        ascii_lowercase
    )
    rng = Random(0)
    synthetic_pages = [
        _label_from_layout(SyntheticLayout(words, rng)) for _ in range(num_layouts)
    ]
    return [*filter(None, map(_label_from_markup, pages)), *synthetic_pages]


def fit_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    sample_size: int = SAMPLE_PAGES,
    num_layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> BlockLabeller:
    """Fit a labeller using ``build_training_pages`` on a bounded sample, which may be empty."""
    sample = bounded_sample(
        pages.select(text_or_empty(html_column).alias("html")), sample_size
    )
    rows = sample.filter(length("html") <= SAMPLE_PAGE_CHARS).collect()
    return BlockLabeller.fit(
        build_training_pages(sorted(html for (html,) in rows), num_layouts)
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add ``text``: the article blocks in page order, one per line, or empty if there are none."""
    text = apply_batch_udf(labeller.main_texts, "string", text_or_empty(html_column))
    return with_struct_fields(pages, struct(text.alias("text")), ["text"])
