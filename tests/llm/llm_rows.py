"""Rows that every operator must handle."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# made up for the tests: nulls, blanks, repeated rows, one very long text, odd characters
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today."),
    (2, "The quick brown fox  jumps over the lazy dog\nnear the river bank today."),
    (3, "The quick brown fox  jumps over the lazy dog\nnear the river bank today."),
    (4, None),
    (5, ""),
    (6, " \t\r\n"),
    (7, "word " * 30000),
    (8, "12345 !!! ---"),
    (9, "é ü 中文字符 😀 a\x00b <s> ▁x"),
    (10, "one"),
    (11, "one"),
    (12, "ONE two"),
    (None, "a row without an id that is otherwise fine and long enough to be kept"),
    (13, "tie tie tie"),
    (13, "tie tie tie"),
    (14, "x" * 5000),
]
