SELECT id, datalog, extension_attributes.is_subscribed AS is_subscribed, extension_attributes.customer_child AS customer_child FROM customer_feed
