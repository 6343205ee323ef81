"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- each row is a separate document, even if its id is null or duplicated, and null ids sort last wherever ids
  are compared;
- other columns pass through unchanged regardless of name, except that an output column overwrites an input column
  of the same name;
- empty input produces an empty result.
"""
