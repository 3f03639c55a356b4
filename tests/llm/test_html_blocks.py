"""Cutting web pages into blocks, on made-up pages with broken markup."""

from __future__ import annotations

import time

import pytest

from loadsmith.llm.html_blocks import blocks

SIZE = 1 << 20


@pytest.mark.parametrize("piece", ["<p ", '<a "', "<! ", "<a =' ", '<a =" ', "<script></script ", "<script>", "</p", "<div>x", "<!-- ", "< ", "<a b='\">", "id ="])
def test_broken_pages_take_linear_time(piece):
    started = time.process_time()
    blocks(piece * (SIZE // len(piece)))
    assert time.process_time() - started < 20


def texts(page: str) -> list[str]:
    return [b.text for b in blocks(page)]


def test_texts_beside_broken_tags():
    assert texts('<p title=5">first</p><p>second</p>') == ["first", "second"]
    assert texts("<p>a < b and c > d</p><p title='x>y'>e</p>") == ["a < b and c > d", "e"]
    assert texts("<p>whole</p><p>cut <a href='x") == ["whole", "cut"]
    assert texts("<p a = 'it>'>x<p data-a=b=\"c\">y") == ["x", "y"]
    assert texts("") == [] and texts("< 5 apples") == ["< 5 apples"]
