-- Every token occurrence as its first code point and length.
SELECT source, substring(word, 1, 1) AS initial, CAST(length(word) AS INTEGER) AS word_length FROM {{text_tokens}}
