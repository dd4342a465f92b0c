FROM port_calls c WHERE EXISTS (FROM site_commodities handled WHERE handled.poi = c.poi)
