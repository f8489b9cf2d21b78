-- Token occurrences at most five code points long.
SELECT source, word FROM {{text_tokens}} WHERE length(word) <= 5
