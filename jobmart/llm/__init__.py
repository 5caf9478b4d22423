"""Operations for preparing language-model training text: each module holds
one operator over a table of documents."""
