"""Column functions: parsing rules, lists, word tokens and text normal form."""
