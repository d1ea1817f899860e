"""Operations that prepare web text as training data for language models."""
