"""Blocks of pages with markup made up for the test."""

import pytest

from parcelspark.llm.main_text import best_marks, blocks, fit_blocks, labelled_pages


@pytest.mark.parametrize("page, want", [
    ('<p>One <a href="x"">two</a> three.</p><p>Four "five" six.</p>', ["One two three.", 'Four "five" six.']),
    ("<p>One <a title='a > b' href=x?y=\"z>two</a>.</p><p>\"Three\"</p>", ["One two.", '"Three"']),
    ("<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds.</p>", ["So E=m holds."]),
    ("<p>See <object data=x>the chart</object> here.</p>", ["See the chart here."]),
    ("<div>One<noscript><p>A table of figures.</p></noscript></div>", ["One", "A table of figures."]),
    ("<p>Q&<b>notes</b> &amp;<i>amp; so</i></p>", ["Q&notes &amp; so"]),
])
def test_no_text_is_lost(page, want):
    assert [b.text for b in blocks(page)] == want


def test_pages_that_the_model_was_not_trained_on():
    pages, wrong, n = labelled_pages(), 0, 0
    for fold in range(5):
        model = fit_blocks([p for i, p in enumerate(pages) if i % 5 != fold])
        for found, marks in pages[fold::5]:
            wrong += sum(a != b for a, b in zip(best_marks(found, model), marks, strict=True))
            n += len(marks)
    assert wrong < 0.03 * n
