"""DataFrame-to-DataFrame operators.

They share two schemas. A *ratings table* has the columns ``user``, ``item`` and ``rating``;
a *factor table* has a unique ``id`` and a ``features`` vector with one weight per component.
"""
