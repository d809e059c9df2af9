"""Per-node DOM features for the main content classifier."""

from __future__ import annotations

import numpy as np

from stopcast.llm.dom import CUE_KINDS, TAG_KINDS, BlockTrees

_BOILERPLATE_TAGS = ("navigation", "header", "footer", "aside", "form")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def compute_node_features(trees: BlockTrees) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix. Features depend only on the node's own page."""
    nodes = np.arange(len(trees))
    parents = trees.parents
    roots = trees.roots
    is_text = trees.chars > 0
    is_child = nodes != roots
    kind_features = [trees.kinds == kind for kind in range(len(TAG_KINDS))]
    content_cue, *boilerplate_cues = (
        trees.cues >> bit & 1 == 1 for bit in range(len(CUE_KINDS))
    )

    chars = trees.below(trees.chars)
    link_chars = trees.below(trees.link_chars)
    prose_chars = chars - link_chars
    n_text_nodes = trees.below(is_text)
    link_density = _safe_ratio(link_chars, chars)
    n_paragraphs = trees.below(is_text & trees.is_kind("paragraph"))
    density_features = [
        chars,
        n_text_nodes,
        n_paragraphs,
        link_density,
        _safe_ratio(chars, n_text_nodes),
        _safe_ratio(chars, trees.ends - nodes),
        _safe_ratio(prose_chars, prose_chars[roots]),
        _safe_ratio(n_paragraphs, n_paragraphs[roots]),
    ]

    # A boilerplate tag or cue on a wrapper around the whole article describes layout, not content.
    is_heading = is_text & trees.is_kind("title", "heading") & (trees.link_chars == 0)
    is_headline = is_heading & (trees.is_kind("title") | (trees.in_title > 0))
    is_landmark = ~is_text & trees.is_kind("article", "main")
    n_headlines = trees.below(is_headline)
    n_landmarks = trees.below(is_landmark)
    is_boilerplate = ~is_text & (
        trees.is_kind(*_BOILERPLATE_TAGS) | np.any(boilerplate_cues, axis=0)
    )
    boilerplate_depth = trees.above(
        is_boilerplate & (n_headlines == 0) & (n_landmarks == 0)
    )
    content_chars = trees.below(
        (trees.chars - trees.link_chars) * (boilerplate_depth == 0)
    )
    landmark_depth = trees.above(is_landmark)
    markup_features = [
        n_headlines,
        n_landmarks,
        boilerplate_depth,
        trees.above(is_boilerplate),
        trees.above(is_boilerplate & (n_headlines == 0)),
        trees.above(
            is_boilerplate
            & (n_headlines == 0)
            & (prose_chars < 0.5 * prose_chars[roots])
        ),
        trees.above(
            ~is_text & (trees.cues >> list(CUE_KINDS).index("comment") & 1 == 1)
        ),
        landmark_depth,
        trees.above(is_landmark & trees.is_kind("article")),
        trees.above(is_landmark & (n_headlines > 0)),
        trees.above(~is_text & content_cue),
        (n_landmarks[roots] > 0) & (landmark_depth == 0) & (n_landmarks == 0),
        n_landmarks[roots],
        n_headlines[roots],
        trees.below(trees.in_title),
        _safe_ratio(content_chars, chars),
        _safe_ratio(content_chars, content_chars[roots]),
    ]

    char_offsets = np.cumsum(trees.chars) - trees.chars
    cumulative_headlines = np.cumsum(is_headline)
    position_features = [
        is_text,
        trees.above(np.ones(len(trees))),
        _safe_ratio(char_offsets - char_offsets[roots], chars[roots]),
        _safe_ratio(nodes - roots, trees.ends[roots] - roots),
        cumulative_headlines - cumulative_headlines[roots],
        trees.above(n_headlines == 0),
    ]

    # A text node represents its parent element, so both use that element's siblings.
    element = np.where(is_text, parents, nodes)
    container = parents[element]
    n_children = np.bincount(parents, is_child, len(trees))
    next_sibling = trees.ends[element].clip(max=len(trees) - 1)
    has_next = trees.ends[element] < trees.ends[container]
    n_child_paragraphs = np.bincount(
        parents, ~is_text & trees.is_kind("paragraph"), len(trees)
    )
    sibling_features = [
        n_children[container],
        n_child_paragraphs[container],
        _safe_ratio(chars[container], n_children[container]),
        _safe_ratio(chars, chars[container]),
        _safe_ratio(prose_chars[container], prose_chars[roots]),
        link_density[container],
        link_density[parents[container]],
        n_headlines[container],
        np.where(has_next, link_density[next_sibling], -1),
        np.where(has_next, chars[next_sibling], -1),
    ]
    groups = (
        kind_features,
        [content_cue],
        boilerplate_cues,
        density_features,
        markup_features,
        position_features,
        sibling_features,
    )
    return np.array([feature for group in groups for feature in group], np.float32)
