"""DataFrame operators: conforming, cleaning and reports over sales rows."""
