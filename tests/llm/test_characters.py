import pytest

from pricetrail.llm.characters import SEGMENT_CHARS, iter_blocks
from pricetrail.llm.decontamination import find_contamination
from tests.llm.corpus import LONG_TEXT, make_documents_df, make_df
from tests.support import collect_rows


@pytest.mark.parametrize("unit", ["a", "QUJD/0+x", "漢字。", "e\u0301"])
def test_long_text_without_whitespace_splits_losslessly_into_bounded_blocks(unit):
    text = unit * (5 * SEGMENT_CHARS // len(unit))
    block_texts = [
        "".join(map(chr, block.points.tolist())).replace("\n", "")
        for block in iter_blocks([text])
    ]
    assert max(map(len, block_texts)) <= 2 * SEGMENT_CHARS
    assert "".join(block_texts) == text


def test_segment_boundary_does_not_split_punctuation_delimited_words(spark):
    text = LONG_TEXT.replace(" ", ",").replace("a", "a\u0301")
    boundary_text = " ".join(
        text[SEGMENT_CHARS - 200 : SEGMENT_CHARS + 200].split(",")[1:-1]
    )
    items = make_df(spark, "item_id long, text string", [(1, boundary_text)])
    assert collect_rows(
        find_contamination(make_documents_df(spark, [(1, text)]), items), "containment"
    ) == [(1.0,)]
