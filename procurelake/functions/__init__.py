"""Column expressions: dates, integers, text, e-mail, phones and countries."""
