"""Extract a page's main article, given which of its blocks are repeated on the host's other pages.

Unique text is the main signal, but it isn't sufficient: reader comments are unique, a host may have a single
page, and an article may quote or copy another. Markup is therefore used too. Navigation and similar boilerplate
is always excluded, an element may be explicitly marked as the article, and content inside a form or a class such
as "comments" is penalized. Unique text overrides that penalty if the page would otherwise have no article.
"""

import numpy as np

# Repeated text keeps a small weight, so that an article is found even when other pages duplicate it.
REPEATED_WEIGHT = 0.01
# Penalized text is considered if the remaining text has less than this share of the page's weight.
_ARTICLE_SHARE = 0.1
# If at least this share of the host's article text is "template", the pages duplicate one article, which must be kept.
_COPIED_SHARE = 0.5
# Minimum length in characters for a block to count as a paragraph rather than a byline or a caption.
_PARAGRAPH_CHARS = 100


def article_blocks(blocks: np.ndarray, containers: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the blocks that make up a page's article.

    Each block has the `Block` fields plus ``size``, ``weight`` (its unique text score), the ``covered`` (by repeated
    text) and ``in_template`` flags, and the host-wide ``unique_share`` and ``template_share`` of its slot.
    """
    if blocks["is_furniture"].all():
        return np.zeros(len(blocks), bool)
    is_candidate = _select_candidate_blocks(blocks, containers)
    weights = blocks["weight"] * (
        is_candidate & ~blocks["is_links"] & ~blocks["is_title"]
    )
    # A heading that is repeated far more than the page's prose is the site's name, not the article's title.
    is_distinctive = (
        2 * blocks["unique_share"] >= blocks["unique_share"][np.argmax(weights)]
    )
    title_index = np.flatnonzero(is_candidate & blocks["is_title"] & is_distinctive)[:1]
    start, end, is_marked_article = _find_main_container(
        containers, weights, blocks["slot"], title_index
    )
    end = _find_comments_start(blocks, weights, start, end)

    article_mask = np.zeros(len(blocks), bool)
    article_mask[start:end] = is_candidate[start:end]
    main_block = blocks[np.argmax(weights * article_mask)]
    is_boilerplate = blocks["covered"] & (blocks["unique_share"] < 0.5)
    if is_marked_article:
        is_boilerplate &= ~blocks["is_heading"] & ~main_block["covered"]
    else:
        is_boilerplate |= blocks["is_links"]
    article_mask &= ~is_boilerplate | (
        weights.any() & (blocks["slot"] == main_block["slot"])
    )
    article_mask[title_index] = True
    return (
        article_mask
        if main_block["template_share"] >= _COPIED_SHARE
        else article_mask & ~blocks["in_template"]
    )


def _select_candidate_blocks(blocks: np.ndarray, containers: np.ndarray) -> np.ndarray:
    """Return the block mask for the lowest penalty (``doubts``) that yields an article by markup, title or weight."""
    is_prose = ~blocks["is_furniture"] & ~blocks["is_links"] & ~blocks["is_heading"]
    for max_penalty in sorted(set(blocks["doubts"][~blocks["is_furniture"]])):
        is_candidate = ~blocks["is_furniture"] & (blocks["doubts"] <= max_penalty)
        prose_mask = is_candidate & is_prose
        unique_mask = is_candidate & ~blocks["covered"]
        if (
            blocks["weight"][prose_mask].sum()
            >= _ARTICLE_SHARE * blocks["weight"][is_prose].sum()
            or _sum_by_container(containers, prose_mask)[containers["is_article"]].any()
            or (
                blocks["is_title"][unique_mask].any()
                and blocks["size"][unique_mask & prose_mask].sum() >= _PARAGRAPH_CHARS
            )
        ):
            break
    return is_candidate


def _find_main_container(
    containers: np.ndarray,
    weights: np.ndarray,
    slots: np.ndarray,
    title_index: np.ndarray,
) -> tuple:
    """Find an element marked as an article that has the title or enough weight, or else the smallest with both.

    The threshold is a third of the highest weight any element holds directly; a comment list spreads its weight
    over many elements. Without a title, use the smallest element that contains the highest-weight element's
    blocks and most of the text in the same slot.
    """
    starts = containers["start"]
    ends = containers["end"]
    # Containers are listed in closing-tag order, so inner ones come first.
    parent_indices = np.zeros(len(weights), np.int64)
    for index in reversed(range(len(containers))):
        parent_indices[starts[index] : ends[index]] = index
    direct_weights = np.bincount(parent_indices, weights)
    total_weights = _sum_by_container(containers, weights)
    has_title = ((starts[:, None] <= title_index) & (title_index < ends[:, None])).any(
        axis=1
    )

    article_indices = np.flatnonzero(
        containers["is_article"]
        & (has_title | (3 * total_weights > direct_weights.max()))
    )
    if len(article_indices):
        return containers[
            max(
                article_indices,
                key=lambda index: (has_title[index], total_weights[index]),
            )
        ].item()
    if len(title_index):
        is_candidate = has_title & (3 * total_weights >= direct_weights.max())
    else:
        in_best_container = parent_indices == direct_weights.argmax()
        same_slot_weights = weights * (
            slots == slots[np.argmax(weights * in_best_container)]
        )
        is_candidate = (
            _sum_by_container(containers, in_best_container) == in_best_container.sum()
        ) & (
            _sum_by_container(containers, same_slot_weights)
            >= 0.8 * same_slot_weights.sum()
        )
    return containers[is_candidate][np.argmin((ends - starts)[is_candidate])].item()


def _find_comments_start(
    blocks: np.ndarray, weights: np.ndarray, start: int, end: int
) -> int:
    """Return the index where unmarked comments start within the article element, or ``end`` if there are none.

    Comments either follow a comment section heading or form a trailing list of similar containers with no
    headings, preceded by at least two paragraphs that are outside such containers.
    """
    paragraph_indices = start + np.flatnonzero(
        (weights[start:end] > 0) & (blocks["size"][start:end] >= _PARAGRAPH_CHARS)
    )
    if not len(paragraph_indices):
        return end
    comment_heading_indices = paragraph_indices[0] + np.flatnonzero(
        blocks["opens_discussion"][paragraph_indices[0] : end]
    )
    if len(comment_heading_indices):
        return comment_heading_indices[0]
    last_index = start + np.flatnonzero(weights[start:end])[-1]
    list_start = blocks["list_start"][last_index]
    is_outside_list = (
        blocks["box_depth"][paragraph_indices[paragraph_indices < list_start]]
        < blocks["box_depth"][list_start]
    )
    if (
        is_outside_list.sum() >= 2
        and not blocks["is_heading"][list_start:last_index].any()
    ):
        return list_start - blocks["is_heading"][list_start - 1]
    return end


def _sum_by_container(containers: np.ndarray, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[containers["end"]] - prefix_sums[containers["start"]]
