-- Feed rows, copies included, with the form in which addresses are compared.
SELECT *, lower(trim(regexp_replace(address, ' +', ' ', 'g'), ' ')) AS address_key FROM listing_feed
