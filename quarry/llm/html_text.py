"""Plain text of HTML pages."""

from __future__ import annotations

import html
import re

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|blockquote|pre)\b[^>]*>",
                    re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")


def html_to_text(page: str | None) -> str:
    """Visible text, one line per block element. Scripts, styles, comments and the head are left out."""
    text = _BLOCK.sub("\n", _HIDDEN.sub(" ", page or "").replace("\n", " "))
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(_TAG.sub("", text)).split("\n"))
    return "\n".join(line for line in lines if line)
