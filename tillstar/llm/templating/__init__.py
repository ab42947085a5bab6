"""A sandboxed compiler for the subset of Jinja used by chat templates.

``syntax`` parses a template into an AST, ``folding`` folds constants, ``reach`` analyzes which
messages it can access, and ``closures`` compiles it to Python functions. Template source is never
passed to ``eval``. A template can only apply the allowlisted ``operations`` to plain data and
cannot access Python attributes.
"""
