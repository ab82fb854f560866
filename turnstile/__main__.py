from turnstile.cli import main

main()
