-- Every mapped zip with every category group.
SELECT z.market, z.zip, g.category, g.aliases AS categories
FROM zip_areas z, category_groups g
WHERE z.mapped
