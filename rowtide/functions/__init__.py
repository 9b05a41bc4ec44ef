"""Column expressions over row images: typing, image edits, time rendering."""
