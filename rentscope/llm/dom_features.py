"""Language-independent DOM node features for the HTML extractor's gradient-boosted trees."""

import numpy as np

from rentscope.llm.dom import Forest

_TAG_GROUPS = {
    "paragraph": ("p",),
    "headline": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "li", "dl", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    "inset": ("blockquote", "pre", "figure", "figcaption"),
    "article": ("article",),
    "main": ("main",),
    "header": ("header",),
    "form": ("form",),
    "furniture": ("nav", "aside", "footer", "menu", "dialog", "search"),
}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _group_max(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value in each node's group."""
    maxima = np.zeros(len(groups), values.dtype)
    np.maximum.at(maxima, groups, values)
    return maxima[groups]


class _NodeStats:
    """Per-node arrays shared by several feature groups."""

    def __init__(self, forest: Forest) -> None:
        tags = np.array([node.tag for node in forest.nodes], str)
        self.forest = forest
        self.root = forest.roots[forest.page]
        self.tag_code = np.unique(tags, return_inverse=True)[1]
        self.tagged = {
            group: np.isin(tags, members) for group, members in _TAG_GROUPS.items()
        }
        self.own_chars = np.array([len(node.text) for node in forest.nodes], np.int64)
        self.own_links = forest.column("linked_chars")
        self.is_run = self.own_chars > 0
        self.chars = forest.below(self.own_chars)
        self.link_density = _safe_ratio(forest.below(self.own_links), self.chars)
        self.headlines = forest.below(self.element("headline"))
        clutter_token = forest.column("clutter_token") > 0
        has_clutter_hint = (
            self.element("furniture") | self.element("form") | clutter_token
        )
        # Exempt wrappers such as class="with-sidebar" that contain the headline and most of the text.
        is_wrapper = (self.headlines > 0) & (2 * self.chars > self.chars[self.root])
        self.is_clutter = has_clutter_hint & ~is_wrapper
        has_content_tag = self.element("article") | self.element("main")
        self.is_content = (
            has_content_tag | (forest.column("content_token") > 0)
        ) & ~self.is_clutter

    def element(self, group: str) -> np.ndarray:
        return self.tagged[group] & ~self.is_run


def _density_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    forest, chars = stats.forest, stats.chars
    punct_counts = np.array(
        [node.text.count(".") + node.text.count(",") for node in forest.nodes], int
    )
    tags = forest.below(forest.column("inline_tags") + ~stats.is_run)
    runs = forest.below(stats.is_run)
    controls = forest.below(forest.column("controls"))
    grandparent = forest.parent[forest.parent]
    return {
        "chars": chars,
        "runs": runs,
        "chars_per_run": _safe_ratio(chars, runs),
        "chars_per_tag": _safe_ratio(chars, tags),
        "stop_density": _safe_ratio(forest.below(punct_counts), chars),
        "flagged_density": _safe_ratio(
            forest.below(forest.column("flagged_chars")), chars
        ),
        "link_density": stats.link_density,
        "parent_link_density": stats.link_density[forest.parent],
        "grandparent_link_density": stats.link_density[grandparent],
        "control_density": _safe_ratio(controls, chars),
        "parent_control_density": _safe_ratio(controls, chars)[forest.parent],
        "page_share": _safe_ratio(chars, chars[stats.root]),
    }


def _markup_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    forest = stats.forest
    is_header = stats.element("header") | (forest.column("header_token") > 0)
    is_masthead = is_header & (forest.above(stats.is_content) == 0)
    articles_above = forest.above(stats.element("article"))
    hint = stats.is_content * (1 + (articles_above > 0)) - 2 * (
        stats.is_clutter | is_masthead
    )
    hint = hint[forest.nearest(hint != 0)]
    content_below = forest.below(stats.is_content)
    is_outside_content = (
        (hint == 0) & (content_below == 0) & (content_below[stats.root] > 0)
    )
    return {
        **{f"is_{group}": mask for group, mask in stats.tagged.items()},
        "is_run": stats.is_run,
        "nearest_hint": hint - is_outside_content,
        "content_above": forest.above(stats.is_content),
        "content_below": content_below,
        "articles_above": articles_above,
        "headers_above": forest.above(is_header),
        "mastheads_above": forest.above(is_masthead),
        "clutter_above": forest.above(stats.is_clutter),
        "bare_clutter_above": forest.above(stats.is_clutter & (stats.headlines == 0)),
    }


def _sibling_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    forest, parent = stats.forest, stats.forest.parent
    subtree_size = np.minimum(forest.end - forest.index, 15)
    _, sibling_group, group_sizes = np.unique(
        (parent * 64 + stats.tag_code) * 16 + subtree_size,
        return_inverse=True,
        return_counts=True,
    )
    siblings = np.bincount(parent, minlength=len(parent))[parent]
    paragraphs = np.bincount(parent, stats.element("paragraph"), len(parent))[parent]
    # Comments and teasers appear as repeated sibling containers with the same structure.
    is_repeated = (
        (group_sizes[sibling_group] > 1) & (subtree_size > 2) & ~stats.tagged["table"]
    )
    return {
        "depth": forest.above(np.ones(len(parent), int)),
        "siblings": siblings,
        "twin_share": group_sizes[sibling_group] / siblings,
        "paragraph_share": paragraphs / siblings,
        "repeated_boxes_above": forest.above(is_repeated),
        "parent_share": _safe_ratio(stats.chars, stats.chars[parent]),
        "largest_sibling_share": _safe_ratio(
            stats.chars, _group_max(parent, stats.chars)
        ),
        "place_in_parent": _safe_ratio(
            forest.index - parent, forest.end[parent] - parent
        ),
        "is_last_child": forest.end == forest.end[parent],
    }


def _position_features(stats: _NodeStats) -> dict[str, np.ndarray]:
    """Compute node positions relative to the headline and the container with the most prose."""
    forest, index = stats.forest, stats.forest.index
    leaf_groups = ("paragraph", "headline", "heading", "list", "inset", "header")
    is_leaf = np.any([stats.tagged[group] for group in leaf_groups], axis=0)
    container = forest.nearest(~is_leaf & (forest.below(stats.is_run) > 1))
    prose = np.bincount(container, stats.own_chars - stats.own_links, len(index))
    prose = np.where(
        forest.above(stats.is_clutter & (stats.headlines == 0)) > 0, prose / 50, prose
    )
    max_prose = _group_max(forest.page, prose)
    densest = _group_max(forest.page, np.where(prose == max_prose, index, 0))
    headline = _group_max(
        forest.page, np.where(stats.element("headline"), index, stats.root)
    )
    chars_before = np.cumsum(stats.own_chars) - stats.own_chars
    features = {
        "box_prose": _safe_ratio(prose[container], max_prose),
        "has_headline": stats.headlines[stats.root] > 0,
        "chars_from_headline": chars_before - chars_before[headline],
        "place_on_page": _safe_ratio(
            chars_before - chars_before[stats.root], stats.chars[stats.root]
        ),
    }
    for name, target in (("densest", densest), ("headline_box", container[headline])):
        contains_target = (index <= target) & (target < forest.end)
        features[f"holds_{name}"] = contains_target
        features[f"side_of_{name}"] = (index >= forest.end[target]) * 1 - (
            index < target
        )
        features[f"steps_from_{name}"] = forest.above(
            ~contains_target & ~stats.is_run & ~is_leaf
        )
    return features


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return all features keyed by name, each as an array with one value per node."""
    stats = _NodeStats(forest)
    return (
        _density_features(stats)
        | _markup_features(stats)
        | _sibling_features(stats)
        | _position_features(stats)
    )
