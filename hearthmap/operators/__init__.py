"""DataFrame transformations: the site's business rules and the join and search operators they are built on."""
