"""CRF feature extraction for HTML pages: named features per block and transition types between adjacent blocks."""

from collections import Counter
from collections.abc import Sequence

from tonearm.llm.pages.blocks import HEADINGS, Block

# A transition type encodes the number of block-level elements exited and entered, each capped at this value.
_MAX_LEVELS = 3
NUM_TRANSITION_TYPES = (_MAX_LEVELS + 1) ** 2

_SENTENCE_ENDS = tuple('.!?…。！？"”')


def get_transition_types(blocks: Sequence[Block]) -> list[int]:
    """Return each block's transition type from the previous block, as an index below `NUM_TRANSITION_TYPES`."""
    transition_types, prev_depth = [], 0
    for block in blocks:
        exited = prev_depth - block.shared_depth
        entered = block.box.depth - block.shared_depth
        transition_types.append(
            min(exited, _MAX_LEVELS) * (_MAX_LEVELS + 1) + min(entered, _MAX_LEVELS)
        )
        prev_depth = block.box.depth
    return transition_types


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the ancestor, text and page position features of each block."""
    if not blocks:
        return []
    page_marks = frozenset().union(*(block.marks for block in blocks))
    content_tag = next(
        (tag for tag in ("<article>", "<main>") if tag in page_marks), None
    )
    densest_idx = _find_densest_block(blocks)
    h1_indices = [i for i, block in enumerate(blocks) if block.box.tag == "h1"]
    headline_idx = max(
        (i for i in h1_indices if i <= densest_idx),
        default=h1_indices[0] if h1_indices else None,
    )
    rel_to_densest = _compute_relative_positions(blocks, densest_idx)
    rel_to_headline = _compute_relative_positions(blocks, headline_idx)
    lead_block = next(
        (
            block
            for block in blocks[headline_idx or 0 :]
            if block.box.tag not in HEADINGS
        ),
        blocks[0],
    )

    features = []
    for block, densest_pos, headline_pos in zip(
        blocks, rel_to_densest, rel_to_headline, strict=True
    ):
        text, box = block.text, block.box
        block_type = "heading" if box.tag in HEADINGS and box.tag != "h1" else box.tag
        length_bin = min(len(text).bit_length(), 10)
        link_density_bin = min(4, -(-4 * block.link_chars // len(text)))
        content_feature = f"{content_tag}:{content_tag in block.marks}"
        landmarks = ">".join(box.landmarks)
        is_plain = block.names is box.container.names
        has_lead_style = _style_key(block) == _style_key(lead_block)
        features.append(
            [
                "bias",
                *block.marks,
                *(f"nearest={name}" for name in block.names),
                f"tag={block_type}",
                f"tag={box.container.tag}>{block_type}",
                f"plain={is_plain},{box.container.tag}>{block_type}",
                f"plain={is_plain},{landmarks}",
                f"opening={has_lead_style},{headline_idx is None},{block_type}",
                f"landmark={box.landmarks[-1:]}",
                f"landmarks={landmarks}",
                f"landmarks={landmarks},{block_type}",
                f"frame={content_feature}",
                f"length={length_bin}",
                f"length={length_bin},{content_feature}",
                f"links={link_density_bin}",
                f"links={link_density_bin},{block_type}",
                f"sentence={text.endswith(_SENTENCE_ENDS)},{block_type}",
                f"copyright={'©' in text}",
                f"densest={densest_pos}",
                f"headline={headline_pos}",
                f"densest={densest_pos},headline={headline_pos}",
            ]
        )
    return features


def _style_key(block: Block) -> tuple:
    """Return a key shared by sibling blocks with the same tag and names."""
    return block.box.container, block.box.tag, block.names


def _find_densest_block(blocks: Sequence[Block]) -> int:
    """Return the index of the first block in the container whose direct blocks have the most non-link text."""
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.box.container] += len(block.text) - block.link_chars
    [(container, _)] = non_link_chars.most_common(1)
    return next(i for i, block in enumerate(blocks) if block.box.container is container)


def _compute_relative_positions(
    blocks: Sequence[Block], origin: int | None
) -> list[str]:
    """Label each block as before or after `origin`, with the levels from `origin` up to their common ancestor."""
    positions = ["none"] * len(blocks)
    if origin is not None:
        positions[origin] = "here"
        for side, indices, offset in (
            ("after", range(origin + 1, len(blocks)), 0),
            ("before", range(origin)[::-1], 1),
        ):
            shared_depth = blocks[origin].box.depth
            for i in indices:
                shared_depth = min(shared_depth, blocks[i + offset].shared_depth)
                positions[i] = (
                    f"{side}{min(blocks[origin].box.depth - shared_depth, _MAX_LEVELS)}"
                )
    return positions
