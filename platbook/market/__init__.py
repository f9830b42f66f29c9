"""Housing market statistics on the research sample of sales."""
