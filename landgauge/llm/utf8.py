"""Incremental UTF-8 validation for byte streams in which characters may span chunk boundaries."""

from __future__ import annotations

import re

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_CONTINUATION_RANGE = (0x80, 0xBF)

# Well-formed UTF-8 (Unicode Standard, table 3-7): maps each lead byte range to its continuation byte ranges.
_VALID_SEQUENCES = {
    (0xC2, 0xDF): (_CONTINUATION_RANGE,),
    (0xE0, 0xE0): ((0xA0, 0xBF), _CONTINUATION_RANGE),
    (0xE1, 0xEC): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xED, 0xED): ((0x80, 0x9F), _CONTINUATION_RANGE),
    (0xEE, 0xEF): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF0, 0xF0): ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF1, 0xF3): (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF4, 0xF4): ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
}
_RANGES_BY_LEAD_BYTE = {
    lead: ranges
    for (low, high), ranges in _VALID_SEQUENCES.items()
    for lead in range(low, high + 1)
}
_NOT_ASCII = re.compile(rb"[\x80-\xff]")


class Utf8StateMachine:
    """Emits complete characters and buffers incomplete ones, tracking the expected continuation byte ranges.

    Each maximal ill-formed subpart is replaced with one U+FFFD, so the output is independent of chunk boundaries.
    """

    def __init__(self) -> None:
        self._expected: tuple[tuple[int, int], ...] = ()
        self._begun = bytearray()

    @property
    def between_characters(self) -> bool:
        """Whether the stream is at a character boundary, with no bytes pending."""
        return not self._expected

    def feed(self, data: bytes) -> bytes:
        """Consume ``data`` and return the completed characters as well-formed UTF-8."""
        output, position = bytearray(), 0
        while position < len(data):
            if self._expected:
                low, high = self._expected[0]
                if not low <= data[position] <= high:
                    output += self.finish()
                    continue
                self._begun.append(data[position])
                self._expected, position = self._expected[1:], position + 1
                if not self._expected:
                    output += self._begun
            elif lead_match := _NOT_ASCII.search(data, position):
                output += data[position : lead_match.start()]
                self._begun, position = bytearray(lead_match[0]), lead_match.end()
                self._expected = _RANGES_BY_LEAD_BYTE.get(self._begun[0], ())
                if not self._expected:
                    output += REPLACEMENT
            else:
                output += data[position:]
                break
        return bytes(output)

    def finish(self) -> bytes:
        """Reset the state, returning U+FFFD if a character was incomplete and empty bytes otherwise."""
        is_incomplete, self._expected = bool(self._expected), ()
        return REPLACEMENT if is_incomplete else b""
