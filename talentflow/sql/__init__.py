"""Reference SQL texts, loaded by query name.

A text may name another with ``{{name}}``; it is replaced by that text, so a
query built on another one restates it only once.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)
