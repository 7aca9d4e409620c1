SELECT *, [
    {'field_name': 'dealrating', 'raw': dealrating, 'lost': deal_score IS NULL},
    {'field_name': 'isonsale', 'raw': isonsale, 'lost': is_on_sale IS NULL},
    {'field_name': 'metacriticscore', 'raw': metacriticscore, 'lost': metacritic_score IS NULL},
    {'field_name': 'normalprice', 'raw': normalprice, 'lost': original_price IS NULL},
    {'field_name': 'releasedate', 'raw': releasedate::VARCHAR, 'lost': release_date IS NULL},
    {'field_name': 'saleprice', 'raw': saleprice, 'lost': sale_price IS NULL},
    {'field_name': 'steamratingpercent', 'raw': steamratingpercent, 'lost': rating IS NULL}
] AS outcomes
FROM ${typed_deals}
