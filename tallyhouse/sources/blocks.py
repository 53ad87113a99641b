"""Find record-aligned split offsets in a CSV file without reading it all in one task.

A line break ends a record unless it is inside a quoted field, which depends on all preceding input.
That context reduces to one of three parser states, so each block is read once, independently, to
find its first record boundary and exit state for each possible entry state. Chaining these small
summaries gives the actual split offsets without shuffling any text.
"""

import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parser states, and a prefix that produces each. The position after a closing quote counts as
# FIELD_START, since a quote transitions to QUOTED in both cases.
FIELD_START, UNQUOTED, QUOTED = range(3)
PARSER_STATE_PREFIXES = (b"", b"x", b'"')

_QUOTED_STRING = rb'"(?:[^"]++|"")*+"'
_STRAY_QUOTE = rb'(?<=[^,\r\n])"'
_TO_RECORD_END = re.compile(
    rb'(?:[^"\r\n]++|%b|%b)*+[\r\n]' % (_STRAY_QUOTE, _QUOTED_STRING)
)
_TO_LAST_QUOTES = re.compile(
    rb'(?:[^"]++|%b|%b(?!\Z))*+' % (_STRAY_QUOTE, _QUOTED_STRING)
)


def summarize_block(block: bytes) -> dict:
    """Summarize how a block parses from each possible entry state.

    Returns whether the block is ``blank``, and two lists indexed by entry state: ``exits`` (the
    exit state) and ``ends`` (the offset just past the first record terminator, or None).
    """
    exit_states, end_offsets = [], []
    for prefix in PARSER_STATE_PREFIXES:
        text = prefix + block
        if remainder := text[_TO_LAST_QUOTES.match(text).end() :]:
            exit_states.append(
                FIELD_START if re.fullmatch(_QUOTED_STRING, remainder) else QUOTED
            )
        else:
            exit_states.append(FIELD_START if text[-1:] in b",\r\n" else UNQUOTED)
        record_match = _TO_RECORD_END.match(text)
        end_offsets.append(record_match and record_match.end() - len(prefix))
    return {
        "blank": not block.strip(b"\r\n"),
        "exits": exit_states,
        "ends": end_offsets,
    }


def find_split_offsets(summaries: Iterable[dict]) -> Iterator[int]:
    """Yield at most one split offset per block, and none before the header.

    Summaries must be in file order and include each block's ``start`` offset.
    """
    state, seen_content = FIELD_START, False
    for block in summaries:
        if seen_content and block["ends"][state] is not None:
            yield block["start"] + block["ends"][state]
        state = block["exits"][state]
        seen_content = seen_content or not block["blank"]
