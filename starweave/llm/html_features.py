"""Feature extraction and markup-based weak labelling for the block labeller."""

import math
from collections import Counter
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from starweave.llm.html_blocks import HINT_WORDS, Block, Element

# Tags encoded in the tag path features. Tags in the same string share one bit.
TAG_GROUPS = (
    "article",
    "main",
    "section",
    "div center",
    "nav menu",
    "header",
    "footer address",
    "aside",
    "form fieldset legend",
    "button select option dialog template",
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "ul ol dl li dd dt",
    "blockquote pre",
    "table tr td th caption",
    "figure figcaption",
)
TAG_BITS = {
    tag: 1 << index for index, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
HINT_BITS = {hint: 1 << index for index, hint in enumerate(HINT_WORDS, len(TAG_GROUPS))}
PATH_SIZE = len(TAG_GROUPS) + len(HINT_WORDS)

CONTENT_BITS = TAG_BITS["article"] | TAG_BITS["main"] | HINT_BITS["story"]
WRAPPER_BITS = CONTENT_BITS | TAG_BITS["div"] | TAG_BITS["section"]
BOILERPLATE_BITS = sum(
    TAG_BITS[tag] for tag in ("nav", "header", "footer", "aside", "form", "button")
)
BOILERPLATE_BITS |= sum(HINT_BITS.values()) - HINT_BITS["story"]

WORD_BUCKETS = 64
N_NUMERIC_FEATURES = 26
N_FEATURES = 2 * PATH_SIZE + N_NUMERIC_FEATURES + WORD_BUCKETS

UNKNOWN_LABEL = -1


class Path(NamedTuple):
    """An element's tag bitmasks and nearest relevant ancestors.

    ``own`` is the element's bitmask, and ``bits`` is the union of the bitmasks along its path.
    ``chrome`` is the nearest element on the path marked as boilerplate (a menu, advert, etc.), and
    ``wrapper`` is the nearest container. ``nearness`` is 2 inside the page's most text-dense
    element, 1 elsewhere inside that element's parent, and 0 otherwise.
    """

    own: int
    bits: int
    chrome: Element | None
    wrapper: Element
    nearness: int


def build_tag_paths(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, Path]:
    """Map each element of a page to its tag path."""
    root = elements[0]
    densest = _find_densest_element(blocks) or root
    proximity = {densest.parent: 1, densest: 2}
    paths = {root: Path(0, 0, None, root, proximity.get(root, 0))}
    for element in elements[1:]:
        mask = _encode_tag_bitmask(element.tag, element.hints)
        parent_path = paths[element.parent]
        if element.tag == "td" and parent_path.nearness < 2:
            # Tables outside the main content are used for layout, so treat their cells as divs.
            mask |= TAG_BITS["div"]
        paths[element] = Path(
            mask,
            parent_path.bits | mask,
            element if mask & BOILERPLATE_BITS else parent_path.chrome,
            (
                element
                if mask & (WRAPPER_BITS | BOILERPLATE_BITS)
                else parent_path.wrapper
            ),
            proximity.get(element, parent_path.nearness),
        )
    return paths


def build_block_features(blocks: list[Block], elements: list[Element]) -> np.ndarray:
    """Build a matrix with one row of tag, tag path, numeric and hashed word features per block."""
    paths = build_tag_paths(blocks, elements)
    root = elements[0]
    vectors = np.empty((len(blocks), N_FEATURES), np.float32)
    if blocks:
        masks = np.array([paths[block.element][:2] for block in blocks])
        tags = (masks[:, :, None] >> np.arange(PATH_SIZE)) & 1
        numeric_features = [
            _compute_numeric_features(block, paths, root) for block in blocks
        ]
        np.concatenate(
            [tags.reshape(len(blocks), -1), numeric_features, _words(blocks)],
            1,
            out=vectors,
        )
    return vectors


def infer_weak_labels(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Label blocks by markup: 1 for main text, 0 for boilerplate, ``UNKNOWN_LABEL`` if unclear."""
    paths = build_tag_paths(blocks, elements)
    root = elements[0]

    def infer_label(block: Block) -> int:
        boilerplate = paths[block.element].chrome
        wrapper = paths[block.element].wrapper
        if boilerplate is not None:
            return (
                UNKNOWN_LABEL
                if boilerplate.has_title or boilerplate.n_chars > 0.8 * root.n_chars
                else 0
            )
        is_article = wrapper.tag == "article" and wrapper.has_title
        return (
            1
            if is_article and 2 * block.n_link_chars < len(block.text)
            else UNKNOWN_LABEL
        )

    return [infer_label(block) for block in blocks]


def _find_densest_element(blocks: list[Block]) -> Element | None:
    """Return the element with the most non-link text in its child paragraphs and direct text."""
    n_blocks = Counter(block.element for block in blocks)
    non_link_chars = Counter()
    for block in blocks:
        is_direct_text = block.element.has_children or n_blocks[block.element] > 1
        container = block.element if is_direct_text else block.element.parent
        non_link_chars[container] += len(block.text) - block.n_link_chars
    return max(non_link_chars, key=non_link_chars.get, default=None)


@lru_cache(maxsize=1024)
def _encode_tag_bitmask(tag: str, hints: frozenset[str]) -> int:
    return TAG_BITS.get("div" if "-" in tag else tag, 0) | sum(
        HINT_BITS[hint] for hint in hints
    )


def _compute_numeric_features(
    block: Block, paths: dict[Element, Path], root: Element
) -> list[float]:
    text = block.text
    element = block.element
    path = paths[block.element]
    wrapper = path.wrapper
    outer_wrapper = paths[wrapper.parent or root].wrapper
    features = [
        min(math.log(len(text)), 7) / 4,
        block.n_link_chars / len(text),
        text[-1] in ".!?",
        "©" in text,
        min(element.depth - block.fork, 4) / 2,
        block.after_rule,
        block.fork < wrapper.depth,
        block.fork < outer_wrapper.depth,
        wrapper is root,
        path.chrome is not None,
        path.chrome is wrapper,
        bool(paths[wrapper].own & CONTENT_BITS),
        path.nearness == 1,
        path.nearness == 2,
    ]
    for ancestor in (
        element.parent or root,
        wrapper,
        outer_wrapper,
        path.chrome or root,
    ):
        text_fraction = ancestor.n_chars / root.n_chars
        link_density = ancestor.n_link_chars / ancestor.n_chars
        features += text_fraction, link_density, ancestor.has_title
    return features


def _words(blocks: list[Block]) -> np.ndarray:
    """Compute normalised term frequencies for each block using feature hashing."""
    block_tokens = [
        block.text.encode(errors="replace").lower().split() for block in blocks
    ]
    token_counts = np.array([len(tokens) for tokens in block_tokens])
    hashes = np.array(
        [token_hash for tokens in block_tokens for token_hash in map(crc32, tokens)]
    )
    flat_indexes = (
        np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, token_counts)
        + hashes % WORD_BUCKETS
    )
    bucket_counts = np.bincount(flat_indexes, minlength=len(blocks) * WORD_BUCKETS)
    return bucket_counts.reshape(-1, WORD_BUCKETS) / token_counts[:, None]
