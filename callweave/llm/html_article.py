"""Telling a page's article from its boilerplate, given how many of the host's pages share each block."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from callweave.llm.html_blocks import Block, Box

# The article may be outweighed by this much, as it is by a long thread of comments.
_RIVAL_FACTOR = 4
# Text that stands among the article's own paragraphs counts as template from so many of the host's pages on,
# as a number and as a share. A page that marks its article explicitly is believed for longer.
_TEMPLATE_PAGES = {False: (2, 0.5), True: (5, 0.9)}


def article_blocks(
    blocks: Sequence[Block],
    boxes: Sequence[Box],
    shared_by: Sequence[int],
    host_pages: int,
) -> list[int]:
    """The numbers of the blocks that make up the article.

    The article lies where the page's unique text does. Within it, repeated blocks are removed, but a quoted passage
    among its own paragraphs stays unless much of the host has it. Repetition is measured against the article's
    rarest paragraph, so an article that the host serves under many addresses is not its own boilerplate.
    """
    usable = [number for number, block in enumerate(blocks) if not block.is_furniture]
    weights = [0.0] * len(blocks)
    for number in usable:
        if not blocks[number].is_link:
            weights[number] = len(blocks[number].text) / shared_by[number] ** 2
    if not any(weights):
        return []

    declared = _declared_article(blocks, boxes, weights)
    extent, body_slot = declared or _unique_run(blocks, boxes, weights, shared_by)
    inside = [number for number in usable if number in extent]
    copies = min(
        shared_by[number] for number in inside if blocks[number].slot == body_slot
    )
    least_pages, least_share = _TEMPLATE_PAGES[declared is not None]

    def is_boilerplate(number: int) -> bool:
        block = blocks[number]
        is_repeated = shared_by[number] >= 2 * copies
        if block.slot == body_slot or block.is_headline:
            return is_repeated and shared_by[number] >= max(
                least_pages, least_share * host_pages
            )
        return is_repeated or block.is_link

    return [number for number in inside if not is_boilerplate(number)]


def _declared_article(
    blocks: Sequence[Block], boxes: Sequence[Box], weights: list[float]
) -> tuple[range, int] | None:
    """The blocks of the weightiest ``article`` element, headed ones first, and the slot of its paragraphs."""
    weight_before = [0, *accumulate(weights)]
    heads_before = [
        0,
        *accumulate(block.is_headline and not block.is_furniture for block in blocks),
    ]
    articles = [
        (
            heads_before[beyond] > heads_before[first],
            weight_before[beyond] - weight_before[first],
            first,
            beyond,
        )
        for _, first, beyond, is_article in boxes
        if is_article
    ]
    has_headline, weight, first, beyond = max(articles, default=(False, 0, 0, 0))
    if not has_headline and _RIVAL_FACTOR * weight < weight_before[-1]:
        return None
    by_slot: Counter[int] = Counter()
    for number in range(first, beyond):
        if not blocks[number].is_furniture:
            by_slot[blocks[number].slot] += weights[number]
    return range(first, beyond), max(by_slot, key=by_slot.get)


def _unique_run(
    blocks: Sequence[Block],
    boxes: Sequence[Box],
    weights: list[float],
    shared_by: Sequence[int],
) -> tuple[range, int]:
    """The blocks from the headline to the end of the first weighty run of unique text after it, and that run's slot."""
    headlines = [
        number
        for number, block in enumerate(blocks)
        if block.is_headline and not block.is_furniture
    ]
    headline = min(headlines, key=shared_by.__getitem__, default=None)
    if headline is not None and not any(weights[headline + 1 :]):
        headline = None
    by_box: Counter[int] = Counter()
    for number in range(0 if headline is None else headline + 1, len(blocks)):
        by_box[blocks[number].box] += weights[number]
    heaviest = max(by_box.values())
    lead = next(
        box for box, weight in by_box.items() if _RIVAL_FACTOR * weight >= heaviest
    )
    slot = next(block.slot for block in blocks if block.box == lead)

    # A box that has the headline is the whole article. Any other may be one section or paragraph of several.
    holder = boxes[
        (
            lead
            if headline is not None and boxes[lead].first <= headline
            else boxes[lead].parent
        )
    ]
    body = [
        number
        for number in range(holder.first, holder.beyond)
        if blocks[number].slot == slot and weights[number]
    ]
    copies = min(shared_by[number] for number in body)
    own = [
        number
        for number in body
        if blocks[number].box == lead or shared_by[number] < 2 * copies
    ]
    return range(own[0] if headline is None else headline, own[-1] + 1), slot
